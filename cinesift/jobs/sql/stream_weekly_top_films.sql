-- The ten most rated films of each week; a rating loaded repeatedly counts once.
WITH ratings AS (
    SELECT DISTINCT userId, movieId, rating, timestamp FROM rating_arrivals
    WHERE userId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
), counts AS (
    SELECT CAST(date_trunc('week', make_timestamp(timestamp * 1000000)) AS DATE) AS week_start,
           movieId, count(*) AS ratings
    FROM ratings GROUP BY ALL
)
SELECT week_start, CAST(row_number() OVER w AS INTEGER) AS rank, movieId, ratings
FROM counts
WINDOW w AS (PARTITION BY week_start ORDER BY ratings DESC, movieId)
QUALIFY row_number() OVER w <= 10
