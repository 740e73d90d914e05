-- Ratings rows occurring more than once, nulls equal to nulls.
SELECT userId, movieId, rating, "timestamp", CAST(count(*) AS BIGINT) AS copies
FROM film_ratings
GROUP BY userId, movieId, rating, "timestamp"
HAVING count(*) > 1
