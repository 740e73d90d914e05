-- Films holding at least one percent of the ratings, with exact counts.
WITH per AS (SELECT movieId, count(*) AS ratings FROM film_ratings WHERE movieId IS NOT NULL GROUP BY movieId),
tot AS (SELECT count(*) AS n FROM film_ratings WHERE movieId IS NOT NULL)
SELECT movieId, CAST(ratings AS BIGINT) AS ratings
FROM per, tot
WHERE ratings >= 0.01 * n
