-- Per converted catalogue column, values that do not convert, over all rows and non-adult rows.
SELECT 'id' AS column_name, 'BIGINT' AS target_type,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT coalesce((regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL), false)) AS BIGINT) AS failures_all,
       CAST(count(*) FILTER (WHERE adult = 'False' AND id IS NOT NULL AND NOT coalesce((regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL), false)) AS BIGINT) AS failures_kept
FROM film_catalog
UNION ALL
SELECT 'budget' AS column_name, 'BIGINT' AS target_type,
       CAST(count(*) FILTER (WHERE budget IS NOT NULL AND NOT coalesce((regexp_full_match(budget, '-?[0-9]+') AND TRY_CAST(budget AS BIGINT) IS NOT NULL), false)) AS BIGINT) AS failures_all,
       CAST(count(*) FILTER (WHERE adult = 'False' AND budget IS NOT NULL AND NOT coalesce((regexp_full_match(budget, '-?[0-9]+') AND TRY_CAST(budget AS BIGINT) IS NOT NULL), false)) AS BIGINT) AS failures_kept
FROM film_catalog
UNION ALL
SELECT 'popularity' AS column_name, 'DOUBLE' AS target_type,
       CAST(count(*) FILTER (WHERE popularity IS NOT NULL AND NOT coalesce(((regexp_full_match(popularity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) OR (regexp_full_match(lower(popularity), '[+-]?(nan|inf|infinity)'))), false)) AS BIGINT) AS failures_all,
       CAST(count(*) FILTER (WHERE adult = 'False' AND popularity IS NOT NULL AND NOT coalesce(((regexp_full_match(popularity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) OR (regexp_full_match(lower(popularity), '[+-]?(nan|inf|infinity)'))), false)) AS BIGINT) AS failures_kept
FROM film_catalog
UNION ALL
SELECT 'release_date' AS column_name, 'DATE' AS target_type,
       CAST(count(*) FILTER (WHERE release_date IS NOT NULL AND NOT coalesce((regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL), false)) AS BIGINT) AS failures_all,
       CAST(count(*) FILTER (WHERE adult = 'False' AND release_date IS NOT NULL AND NOT coalesce((regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL), false)) AS BIGINT) AS failures_kept
FROM film_catalog
UNION ALL
SELECT 'runtime' AS column_name, 'DOUBLE' AS target_type,
       CAST(count(*) FILTER (WHERE runtime IS NOT NULL AND NOT coalesce(((regexp_full_match(runtime, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) OR (regexp_full_match(lower(runtime), '[+-]?(nan|inf|infinity)'))), false)) AS BIGINT) AS failures_all,
       CAST(count(*) FILTER (WHERE adult = 'False' AND runtime IS NOT NULL AND NOT coalesce(((regexp_full_match(runtime, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) OR (regexp_full_match(lower(runtime), '[+-]?(nan|inf|infinity)'))), false)) AS BIGINT) AS failures_kept
FROM film_catalog
UNION ALL
SELECT 'revenue' AS column_name, 'DOUBLE' AS target_type,
       CAST(count(*) FILTER (WHERE revenue IS NOT NULL AND NOT coalesce(((regexp_full_match(revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) OR (regexp_full_match(lower(revenue), '[+-]?(nan|inf|infinity)'))), false)) AS BIGINT) AS failures_all,
       CAST(count(*) FILTER (WHERE adult = 'False' AND revenue IS NOT NULL AND NOT coalesce(((regexp_full_match(revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) OR (regexp_full_match(lower(revenue), '[+-]?(nan|inf|infinity)'))), false)) AS BIGINT) AS failures_kept
FROM film_catalog
UNION ALL
SELECT 'vote_average' AS column_name, 'DOUBLE' AS target_type,
       CAST(count(*) FILTER (WHERE vote_average IS NOT NULL AND NOT coalesce(((regexp_full_match(vote_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) OR (regexp_full_match(lower(vote_average), '[+-]?(nan|inf|infinity)'))), false)) AS BIGINT) AS failures_all,
       CAST(count(*) FILTER (WHERE adult = 'False' AND vote_average IS NOT NULL AND NOT coalesce(((regexp_full_match(vote_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) OR (regexp_full_match(lower(vote_average), '[+-]?(nan|inf|infinity)'))), false)) AS BIGINT) AS failures_kept
FROM film_catalog
UNION ALL
SELECT 'vote_count' AS column_name, 'BIGINT' AS target_type,
       CAST(count(*) FILTER (WHERE vote_count IS NOT NULL AND NOT coalesce((regexp_full_match(vote_count, '-?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract(vote_count, '^(-?[0-9]+)', 1) AS BIGINT) IS NOT NULL), false)) AS BIGINT) AS failures_all,
       CAST(count(*) FILTER (WHERE adult = 'False' AND vote_count IS NOT NULL AND NOT coalesce((regexp_full_match(vote_count, '-?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract(vote_count, '^(-?[0-9]+)', 1) AS BIGINT) IS NOT NULL), false)) AS BIGINT) AS failures_kept
FROM film_catalog
