-- Ratings with epoch seconds as naive UTC timestamps.
SELECT userId, movieId, rating, make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS rated_at
FROM film_ratings
