-- Per hour of receipt: rows, rows without a valid day, rows a day or more late, non-positive and NULL amounts.
WITH s AS (SELECT received_at, amount, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM purchases)
SELECT date_trunc('hour', received_at) AS hour,
       CAST(count(*) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS invalid_day,
       CAST(count(*) FILTER (WHERE day IS NOT NULL AND CAST(received_at AS DATE) - day >= 1) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE amount <= 0) AS BIGINT) AS zero_or_less,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount
FROM s GROUP BY 1
