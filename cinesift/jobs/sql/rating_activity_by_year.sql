-- Ratings, half-star ratings and distinct known raters per UTC year of the timestamp.
SELECT CAST(year(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS ratings,
       CAST(count(CASE WHEN rating <> floor(rating) THEN 1 END) AS BIGINT) AS half_star,
       CAST(count(DISTINCT userId) AS BIGINT) AS raters
FROM film_ratings
GROUP BY 1
