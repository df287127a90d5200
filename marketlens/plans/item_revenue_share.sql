-- Per item code with sales: sales, spend, share of spend, rank by spend (ties to the lower code, NULL last).
WITH per AS (
  SELECT item_code, count(*) AS n, sum(amount) AS spend FROM purchases WHERE amount > 0 GROUP BY item_code
)
SELECT item_code, CAST(n AS BIGINT) AS purchases, CAST(spend AS DECIMAL(22,2)) AS spend,
       CAST(spend AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE) AS spend_share,
       CAST(row_number() OVER (ORDER BY spend DESC, item_code ASC NULLS LAST) AS INTEGER) AS spend_rank
FROM per
