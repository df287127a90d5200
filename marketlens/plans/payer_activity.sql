-- Buyers, sales per buyer and spend per buyer, grouped by the raw payer flag and labelled afterwards.
WITH g AS (
  SELECT u.payer AS flag,
         count(DISTINCT u.id) AS buyers,
         count(*) AS n,
         CAST(sum(e.amount) * 100 AS HUGEINT) AS cents
  FROM players u JOIN purchases e ON u.id = e.id
  WHERE e.amount > 0
  GROUP BY u.payer
)
SELECT CASE WHEN flag = 0 THEN 'неплатящий игрок' WHEN flag = 1 THEN 'платящий игрок' END AS payer,
       CAST(buyers AS BIGINT) AS count_users,
       CAST((200 * CAST(n AS HUGEINT) + buyers) // (2 * buyers) AS DOUBLE) / 100 AS avg_count_per_user,
       CAST((2 * cents + buyers) // (2 * buyers) AS DOUBLE) / 100 AS avg_sum_per_user
FROM g
