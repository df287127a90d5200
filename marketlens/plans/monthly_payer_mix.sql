-- Per month of dated sales by known players: buyers, paying buyers, their share, spend by payer kind.
WITH s AS (
  SELECT e.id, e.amount, u.payer,
         CASE WHEN regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(e.date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM purchases e JOIN players u ON e.id = u.id
  WHERE e.amount > 0
),
g AS (
  SELECT date_trunc('month', day) AS month,
         count(DISTINCT id) AS buyers,
         count(DISTINCT CASE WHEN payer = 1 THEN id END) AS paying,
         sum(CASE WHEN payer = 1 THEN amount END) AS pspend,
         sum(CASE WHEN payer = 1 THEN NULL ELSE amount END) AS ospend
  FROM s WHERE day IS NOT NULL GROUP BY 1
)
SELECT CAST(month AS DATE) AS month,
       CAST(buyers AS BIGINT) AS buyers,
       CAST(paying AS BIGINT) AS paying_buyers,
       CAST((200 * CAST(paying AS HUGEINT) + buyers) // (2 * buyers) AS DOUBLE) / 100 AS share_paying,
       CAST(pspend AS DECIMAL(22,2)) AS payer_spend,
       CAST(ospend AS DECIMAL(22,2)) AS other_spend
FROM g
