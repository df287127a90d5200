-- Every dated sale with the days since the player's previous sale.
WITH s AS (SELECT id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM purchases WHERE amount > 0)
SELECT id, day, CAST(day - lag(day) OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS gap_days
FROM s WHERE day IS NOT NULL
