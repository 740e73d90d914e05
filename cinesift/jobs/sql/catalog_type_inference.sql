-- Narrowest type every value of each raw catalogue column fits.
SELECT 'adult' AS column_name,
       CASE WHEN count(adult) = count(*) AND count(*) FILTER (WHERE adult IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(adult) = count(*) AND count(*) FILTER (WHERE regexp_full_match(adult, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(adult, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(adult) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(adult) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'belongs_to_collection' AS column_name,
       CASE WHEN count(belongs_to_collection) = count(*) AND count(*) FILTER (WHERE belongs_to_collection IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(belongs_to_collection) = count(*) AND count(*) FILTER (WHERE regexp_full_match(belongs_to_collection, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(belongs_to_collection, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(belongs_to_collection) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(belongs_to_collection) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'budget' AS column_name,
       CASE WHEN count(budget) = count(*) AND count(*) FILTER (WHERE budget IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(budget) = count(*) AND count(*) FILTER (WHERE regexp_full_match(budget, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(budget, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(budget) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(budget) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'genres' AS column_name,
       CASE WHEN count(genres) = count(*) AND count(*) FILTER (WHERE genres IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(genres) = count(*) AND count(*) FILTER (WHERE regexp_full_match(genres, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(genres, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(genres) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(genres) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'homepage' AS column_name,
       CASE WHEN count(homepage) = count(*) AND count(*) FILTER (WHERE homepage IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(homepage) = count(*) AND count(*) FILTER (WHERE regexp_full_match(homepage, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(homepage, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(homepage) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(homepage) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'id' AS column_name,
       CASE WHEN count(id) = count(*) AND count(*) FILTER (WHERE id IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(id) = count(*) AND count(*) FILTER (WHERE regexp_full_match(id, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(id) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(id) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'imdb_id' AS column_name,
       CASE WHEN count(imdb_id) = count(*) AND count(*) FILTER (WHERE imdb_id IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(imdb_id) = count(*) AND count(*) FILTER (WHERE regexp_full_match(imdb_id, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(imdb_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(imdb_id) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(imdb_id) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'original_language' AS column_name,
       CASE WHEN count(original_language) = count(*) AND count(*) FILTER (WHERE original_language IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(original_language) = count(*) AND count(*) FILTER (WHERE regexp_full_match(original_language, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(original_language, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(original_language) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(original_language) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'original_title' AS column_name,
       CASE WHEN count(original_title) = count(*) AND count(*) FILTER (WHERE original_title IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(original_title) = count(*) AND count(*) FILTER (WHERE regexp_full_match(original_title, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(original_title, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(original_title) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(original_title) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'overview' AS column_name,
       CASE WHEN count(overview) = count(*) AND count(*) FILTER (WHERE overview IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(overview) = count(*) AND count(*) FILTER (WHERE regexp_full_match(overview, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(overview, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(overview) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(overview) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'popularity' AS column_name,
       CASE WHEN count(popularity) = count(*) AND count(*) FILTER (WHERE popularity IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(popularity) = count(*) AND count(*) FILTER (WHERE regexp_full_match(popularity, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(popularity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(popularity) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(popularity) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'poster_path' AS column_name,
       CASE WHEN count(poster_path) = count(*) AND count(*) FILTER (WHERE poster_path IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(poster_path) = count(*) AND count(*) FILTER (WHERE regexp_full_match(poster_path, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(poster_path, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(poster_path) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(poster_path) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'production_companies' AS column_name,
       CASE WHEN count(production_companies) = count(*) AND count(*) FILTER (WHERE production_companies IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(production_companies) = count(*) AND count(*) FILTER (WHERE regexp_full_match(production_companies, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(production_companies, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(production_companies) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(production_companies) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'production_countries' AS column_name,
       CASE WHEN count(production_countries) = count(*) AND count(*) FILTER (WHERE production_countries IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(production_countries) = count(*) AND count(*) FILTER (WHERE regexp_full_match(production_countries, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(production_countries, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(production_countries) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(production_countries) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'release_date' AS column_name,
       CASE WHEN count(release_date) = count(*) AND count(*) FILTER (WHERE release_date IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(release_date) = count(*) AND count(*) FILTER (WHERE regexp_full_match(release_date, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(release_date, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(release_date) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(release_date) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'revenue' AS column_name,
       CASE WHEN count(revenue) = count(*) AND count(*) FILTER (WHERE revenue IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(revenue) = count(*) AND count(*) FILTER (WHERE regexp_full_match(revenue, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(revenue) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(revenue) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'runtime' AS column_name,
       CASE WHEN count(runtime) = count(*) AND count(*) FILTER (WHERE runtime IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(runtime) = count(*) AND count(*) FILTER (WHERE regexp_full_match(runtime, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(runtime, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(runtime) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(runtime) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'spoken_languages' AS column_name,
       CASE WHEN count(spoken_languages) = count(*) AND count(*) FILTER (WHERE spoken_languages IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(spoken_languages) = count(*) AND count(*) FILTER (WHERE regexp_full_match(spoken_languages, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(spoken_languages, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(spoken_languages) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(spoken_languages) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'status' AS column_name,
       CASE WHEN count(status) = count(*) AND count(*) FILTER (WHERE status IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(status) = count(*) AND count(*) FILTER (WHERE regexp_full_match(status, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(status, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(status) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(status) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'tagline' AS column_name,
       CASE WHEN count(tagline) = count(*) AND count(*) FILTER (WHERE tagline IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(tagline) = count(*) AND count(*) FILTER (WHERE regexp_full_match(tagline, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(tagline, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(tagline) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(tagline) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'title' AS column_name,
       CASE WHEN count(title) = count(*) AND count(*) FILTER (WHERE title IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(title) = count(*) AND count(*) FILTER (WHERE regexp_full_match(title, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(title, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(title) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(title) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'video' AS column_name,
       CASE WHEN count(video) = count(*) AND count(*) FILTER (WHERE video IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(video) = count(*) AND count(*) FILTER (WHERE regexp_full_match(video, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(video, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(video) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(video) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'vote_average' AS column_name,
       CASE WHEN count(vote_average) = count(*) AND count(*) FILTER (WHERE vote_average IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(vote_average) = count(*) AND count(*) FILTER (WHERE regexp_full_match(vote_average, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(vote_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(vote_average) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(vote_average) AS BIGINT) AS nulls
FROM film_catalog
UNION ALL
SELECT 'vote_count' AS column_name,
       CASE WHEN count(vote_count) = count(*) AND count(*) FILTER (WHERE vote_count IN ('True', 'False')) = count(*) THEN 'BOOLEAN'
            WHEN count(vote_count) = count(*) AND count(*) FILTER (WHERE regexp_full_match(vote_count, '-?[0-9]+')) = count(*) THEN 'BIGINT'
            WHEN count(*) FILTER (WHERE regexp_full_match(vote_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = count(vote_count) THEN 'DOUBLE'
            ELSE 'STRING' END AS inferred_type,
       CAST(count(*) - count(vote_count) AS BIGINT) AS nulls
FROM film_catalog
