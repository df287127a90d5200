-- The race funnel for every race, zero-filled counts, NULL ratios on a zero denominator.
WITH pl AS (SELECT race_id, count(*) AS players FROM players GROUP BY race_id),
b AS (
  SELECT u.race_id,
         count(DISTINCT e.id) AS buyers,
         count(DISTINCT CASE WHEN u.payer = 1 THEN e.id END) AS paying,
         count(*) AS n,
         CAST(sum(e.amount) * 100 AS HUGEINT) AS cents
  FROM players u JOIN purchases e ON u.id = e.id
  WHERE e.amount > 0
  GROUP BY u.race_id
),
j AS (
  SELECT r.race_id, r.race,
         CAST(coalesce(pl.players, 0) AS HUGEINT) AS players,
         CAST(coalesce(b.buyers, 0) AS HUGEINT) AS buyers,
         CAST(coalesce(b.paying, 0) AS HUGEINT) AS paying,
         CAST(b.n AS HUGEINT) AS n, b.cents
  FROM races r LEFT JOIN pl ON r.race_id = pl.race_id LEFT JOIN b ON r.race_id = b.race_id
)
SELECT race_id, race,
       CAST(players AS BIGINT) AS count_total_id,
       CAST(buyers AS BIGINT) AS count_users_buy_item,
       CAST(paying AS BIGINT) AS count_payer_buyers,
       CASE WHEN players = 0 THEN NULL ELSE CAST((200 * buyers + players) // (2 * players) AS DOUBLE) / 100 END AS share_users_buy_item,
       CASE WHEN buyers = 0 THEN NULL ELSE CAST((200 * paying + buyers) // (2 * buyers) AS DOUBLE) / 100 END AS share_payer_users,
       CASE WHEN buyers = 0 THEN NULL ELSE CAST((200 * n + buyers) // (2 * buyers) AS DOUBLE) / 100 END AS avg_count_buy_per_user,
       CASE WHEN buyers = 0 THEN NULL ELSE CAST((2 * cents + buyers) // (2 * buyers) AS DOUBLE) / 100 END AS avg_sum_buy_per_user,
       CASE WHEN coalesce(n, 0) = 0 THEN NULL ELSE CAST((2 * cents + n) // (2 * n) AS DOUBLE) / 100 END AS avg_price_item_per_user
FROM j
