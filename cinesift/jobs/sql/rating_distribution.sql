-- One row per rated film, one count per half-star value.
SELECT movieId,
  CAST(count(CASE WHEN rating = 0.5 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_0_5,
  CAST(count(CASE WHEN rating = 1.0 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_1_0,
  CAST(count(CASE WHEN rating = 1.5 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_1_5,
  CAST(count(CASE WHEN rating = 2.0 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_2_0,
  CAST(count(CASE WHEN rating = 2.5 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_2_5,
  CAST(count(CASE WHEN rating = 3.0 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_3_0,
  CAST(count(CASE WHEN rating = 3.5 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_3_5,
  CAST(count(CASE WHEN rating = 4.0 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_4_0,
  CAST(count(CASE WHEN rating = 4.5 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_4_5,
  CAST(count(CASE WHEN rating = 5.0 AND userId IS NOT NULL THEN 1 END) AS BIGINT) AS rating_5_0
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId
