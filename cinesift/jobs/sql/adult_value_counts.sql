-- Frequency of each raw adult value.
SELECT adult, CAST(count(*) AS BIGINT) AS count
FROM film_catalog
WHERE adult IS NOT NULL
GROUP BY adult
ORDER BY count DESC, adult
