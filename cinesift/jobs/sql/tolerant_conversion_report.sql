-- Non-null kept catalogue values of id and popularity that do not convert.
SELECT 'id' AS column_name,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT coalesce(regexp_full_match(id, '-?[0-9]+')
                                                                AND TRY_CAST(id AS BIGINT) IS NOT NULL, false)) AS BIGINT) AS failures
FROM film_catalog WHERE adult = 'False'
UNION ALL
SELECT 'popularity' AS column_name,
       CAST(count(*) FILTER (WHERE popularity IS NOT NULL AND NOT coalesce(
                regexp_full_match(popularity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(popularity), '[+-]?(nan|inf|infinity)'), false)) AS BIGINT) AS failures
FROM film_catalog WHERE adult = 'False'
