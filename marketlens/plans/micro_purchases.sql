-- Sales of at most 1.00: count, share of sales, spend, share of spend.
WITH a AS (
  SELECT count(*) FILTER (WHERE amount <= 1) AS micro, count(*) AS pos,
         sum(amount) FILTER (WHERE amount <= 1) AS mspend, sum(amount) AS spend
  FROM purchases WHERE amount > 0
)
SELECT CAST(micro AS BIGINT) AS micro_purchases, CAST(pos AS BIGINT) AS positive_purchases,
       CASE WHEN pos = 0 THEN NULL ELSE CAST(micro AS DOUBLE) / pos END AS micro_share,
       CAST(mspend AS DECIMAL(22,2)) AS micro_spend,
       CASE WHEN spend = 0 THEN NULL ELSE CAST(mspend AS DOUBLE) / CAST(spend AS DOUBLE) END AS spend_share
FROM a
