-- Frequency of each raw video value among non-adult rows.
SELECT video, CAST(count(*) AS BIGINT) AS count
FROM film_catalog
WHERE adult = 'False' AND video IS NOT NULL
GROUP BY video
ORDER BY count DESC, video
