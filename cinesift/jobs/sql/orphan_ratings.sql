-- Ratings per film id matching no id of the cleaned (non-adult) catalogue.
WITH ids AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS movieId
  FROM film_catalog
  WHERE adult = 'False' AND regexp_full_match(id, '-?[0-9]+')
)
SELECT r.movieId, CAST(count(*) AS BIGINT) AS ratings
FROM film_ratings r
WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.movieId = r.movieId)
GROUP BY r.movieId
