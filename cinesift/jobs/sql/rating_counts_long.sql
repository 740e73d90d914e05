-- Ratings with a known user per film and rating value.
SELECT movieId, rating, CAST(count(userId) AS BIGINT) AS count
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
