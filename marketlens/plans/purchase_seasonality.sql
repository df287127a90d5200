-- Month-of-year profile of dated sales, years pooled; exact 2-place share and mean.
WITH s AS (SELECT amount, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM purchases WHERE amount > 0),
g AS (
  SELECT month(day) AS m, count(*) AS n, sum(amount) AS spend
  FROM s WHERE day IS NOT NULL GROUP BY 1
)
SELECT CAST(m AS INTEGER) AS number_month,
       CAST(n AS BIGINT) AS purchases,
       CAST((200 * CAST(n AS HUGEINT) + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 AS share,
       CAST(spend AS DECIMAL(22,2)) AS spend,
       CAST((2 * CAST(spend * 100 AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS avg_amount,
       CAST(row_number() OVER (ORDER BY n DESC, m) AS INTEGER) AS rank_month
FROM g
