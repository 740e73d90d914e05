-- Non-adult catalogue rows with converted types; a bad id, budget, popularity or release date raises.
WITH kept AS (
    SELECT * FROM film_catalog WHERE adult = 'False'
), checked AS (
    SELECT *,
           regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL AS id_ok,
           regexp_full_match(budget, '-?[0-9]+') AND TRY_CAST(budget AS BIGINT) IS NOT NULL AS budget_ok,
           regexp_full_match(popularity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               OR regexp_full_match(lower(popularity), '[+-]?(nan|inf|infinity)') AS popularity_ok,
           regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL AS release_date_ok
    FROM kept
)
SELECT
    CASE WHEN id IS NULL THEN NULL WHEN id_ok THEN CAST(id AS BIGINT)
         ELSE error('cannot convert id value to bigint: ' || id) END AS id,
    imdb_id, title, original_title, tagline, belongs_to_collection,
    CASE WHEN budget IS NOT NULL AND budget_ok THEN CAST(budget AS BIGINT)
         ELSE error('cannot convert budget value to bigint: ' || coalesce(budget, 'null')) END AS budget,
    CASE WHEN regexp_full_match(revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isnan(TRY_CAST(revenue AS DOUBLE)) AND NOT isinf(TRY_CAST(revenue AS DOUBLE))
         THEN TRY_CAST(revenue AS DOUBLE) END AS revenue,
    CASE WHEN regexp_full_match(runtime, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isnan(TRY_CAST(runtime AS DOUBLE)) AND NOT isinf(TRY_CAST(runtime AS DOUBLE))
         THEN TRY_CAST(runtime AS DOUBLE) END AS runtime,
    CASE WHEN release_date IS NULL THEN NULL
         WHEN release_date_ok THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE)
         ELSE error('cannot convert release_date value to date: ' || release_date) END AS release_date,
    CASE WHEN popularity IS NULL THEN NULL
         WHEN NOT popularity_ok THEN error('cannot convert popularity value to double: ' || popularity)
         WHEN regexp_full_match(popularity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isnan(TRY_CAST(popularity AS DOUBLE)) AND NOT isinf(TRY_CAST(popularity AS DOUBLE))
         THEN TRY_CAST(popularity AS DOUBLE) END AS popularity,
    CASE WHEN regexp_full_match(vote_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isnan(TRY_CAST(vote_average AS DOUBLE)) AND NOT isinf(TRY_CAST(vote_average AS DOUBLE))
         THEN TRY_CAST(vote_average AS DOUBLE) END AS vote_average,
    CASE WHEN regexp_full_match(vote_count, '-?[0-9]+(\.0*)?')
         THEN TRY_CAST(regexp_extract(vote_count, '^(-?[0-9]+)', 1) AS BIGINT) END AS vote_count,
    coalesce(video = 'True', false) AS video,
    genres, original_language, overview, spoken_languages, production_companies,
    production_countries, homepage, poster_path, status
FROM checked
