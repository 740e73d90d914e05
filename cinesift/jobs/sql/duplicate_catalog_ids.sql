-- Catalogue ids on more than one line, with the number of distinct lines.
WITH lines AS (
  SELECT adult, belongs_to_collection, budget, genres, homepage, id, imdb_id, original_language, original_title, overview, popularity, poster_path, production_companies, production_countries, release_date, revenue, runtime, spoken_languages, status, tagline, title, video, vote_average, vote_count, count(*) AS copies
  FROM film_catalog
  WHERE id IS NOT NULL
  GROUP BY ALL
)
SELECT id, CAST(sum(copies) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS distinct_lines
FROM lines
GROUP BY id
HAVING sum(copies) > 1
