-- Distinct known raters per film (exact).
SELECT movieId, CAST(count(DISTINCT userId) AS BIGINT) AS raters
FROM film_ratings
WHERE movieId IS NOT NULL
GROUP BY movieId
