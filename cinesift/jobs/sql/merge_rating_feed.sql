-- Each user's current rating of each film, from the log and the feed.
WITH ratings AS (
    SELECT userId, movieId, rating, timestamp, 0 AS fed, 0 AS load_pos FROM film_ratings
    UNION ALL
    SELECT userId, movieId, rating, timestamp, 1, load_pos FROM rating_arrivals
)
SELECT userId, movieId, rating, timestamp
FROM ratings
WHERE userId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userId, movieId ORDER BY timestamp DESC, fed DESC, load_pos DESC, rating DESC) = 1
