-- Rows per days between the purchase day and the day of receipt, and their share.
WITH s AS (SELECT received_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM purchases)
SELECT CAST(CAST(received_at AS DATE) - day AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM s WHERE day IS NOT NULL GROUP BY 1
