-- Per day: positive purchases arriving before the three-day lateness limit, their spend, and the too-late ones.
-- A row's limit is the greatest day among rows received strictly earlier, minus three days.
WITH s AS (SELECT received_at, amount, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM purchases),
c AS (SELECT * FROM s WHERE day IS NOT NULL),
instants AS (SELECT received_at, max(day) AS latest FROM c GROUP BY received_at),
marks AS (SELECT received_at, max(latest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM instants),
f AS (SELECT c.day, c.amount, coalesce(c.day < m.mark - 3, false) AS too_late FROM c JOIN marks m USING (received_at) WHERE c.amount > 0)
SELECT day,
       CAST(count(*) FILTER (WHERE NOT too_late) AS BIGINT) AS purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT too_late), 0) AS DECIMAL(22,2)) AS spend,
       CAST(count(*) FILTER (WHERE too_late) AS BIGINT) AS too_late
FROM f GROUP BY day
