-- Player-to-buyer funnel per race, only races with at least one paying buyer.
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
)
SELECT r.race_id, r.race,
       CAST(pl.players AS BIGINT) AS count_total_id,
       CAST(b.buyers AS BIGINT) AS count_users_buy_item,
       CAST((200 * CAST(b.buyers AS HUGEINT) + pl.players) // (2 * pl.players) AS DOUBLE) / 100 AS share_users_buy_item,
       CAST((200 * CAST(b.paying AS HUGEINT) + b.buyers) // (2 * b.buyers) AS DOUBLE) / 100 AS share_payer_users,
       CAST((200 * CAST(b.n AS HUGEINT) + b.buyers) // (2 * b.buyers) AS DOUBLE) / 100 AS avg_count_buy_per_user,
       CAST((2 * b.cents + b.buyers) // (2 * b.buyers) AS DOUBLE) / 100 AS avg_sum_buy_per_user,
       CAST((2 * b.cents + b.n) // (2 * b.n) AS DOUBLE) / 100 AS avg_price_item_per_user
FROM b JOIN pl ON b.race_id = pl.race_id JOIN races r ON r.race_id = b.race_id
WHERE b.paying > 0
