-- Every buyer in ten NTILE spend tiers, biggest spenders first, ties by id.
WITH per AS (
  SELECT id, count(*) AS n, sum(amount) AS spend FROM purchases WHERE amount > 0 GROUP BY id
)
SELECT id, CAST(n AS BIGINT) AS purchases, CAST(spend AS DECIMAL(22,2)) AS spend,
       CAST(ntile(10) OVER (ORDER BY spend DESC, id) AS INTEGER) AS tier
FROM per
