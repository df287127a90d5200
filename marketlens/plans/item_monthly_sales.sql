-- Sales, spend and distinct buyers per calendar month and item code.
WITH s AS (SELECT id, item_code, amount, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM purchases WHERE amount > 0)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, item_code,
       CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(amount) AS DECIMAL(22,2)) AS spend,
       CAST(count(DISTINCT id) AS BIGINT) AS buyers
FROM s WHERE day IS NOT NULL GROUP BY 1, 2
