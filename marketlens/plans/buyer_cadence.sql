-- Buyers with at least 25 dated sales: count, first and last day, mean gap.
WITH s AS (SELECT id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM purchases WHERE amount > 0)
SELECT id, CAST(count(*) AS BIGINT) AS purchases, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) AS DOUBLE) / (count(*) - 1) AS mean_gap_days
FROM s WHERE day IS NOT NULL GROUP BY id HAVING count(*) >= 25
