-- Frequency of each non-null rating.
SELECT rating, CAST(count(*) AS BIGINT) AS count
FROM film_ratings
WHERE rating IS NOT NULL
GROUP BY rating
ORDER BY count DESC, rating
