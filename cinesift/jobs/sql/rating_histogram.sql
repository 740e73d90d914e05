-- Ten equal-width bins from the smallest to the largest rating.
WITH v AS (SELECT rating AS x FROM film_ratings WHERE rating IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 10 AS lower,
             lo + i * (hi - lo) / 10 AS upper, hi
      FROM s, range(1, 11) t(i))
SELECT b.bin, b.lower, b.upper,
       CAST(count(v.x) AS BIGINT) AS count
FROM b LEFT JOIN v
  ON v.x >= b.lower AND (v.x < b.upper OR (b.bin = 10 AND v.x = b.hi))
GROUP BY b.bin, b.lower, b.upper
ORDER BY b.bin
