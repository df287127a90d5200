-- Per purchase day: distinct buyers, sales, spend and the per-buyer ratios.
WITH s AS (SELECT id, amount, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM purchases WHERE amount > 0)
SELECT day,
       CAST(count(DISTINCT id) AS BIGINT) AS buyers,
       CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(amount) AS DECIMAL(22,2)) AS spend,
       CAST(count(*) AS DOUBLE) / count(DISTINCT id) AS purchases_per_buyer,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT id) AS spend_per_buyer
FROM s WHERE day IS NOT NULL GROUP BY day
