-- Ratings over a day older than the lower median of the ten rows before and after them.
WITH placed AS (
    SELECT *, list_sort(list(timestamp) OVER (
        ORDER BY load_pos ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)) AS around
    FROM rating_arrivals
    WHERE timestamp IS NOT NULL
)
SELECT load_pos, userId, movieId, rating, timestamp,
       around[(len(around) + 1) // 2] - timestamp AS seconds_late
FROM placed
WHERE around[(len(around) + 1) // 2] - timestamp > 86400
