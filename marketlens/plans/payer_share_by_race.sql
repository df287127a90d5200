-- Per race name: players, payers, payer share rounded exactly to 2 places (halves away from zero).
WITH g AS (
  SELECT r.race, count(*) AS n, sum(u.payer) AS payers, count(u.payer) AS known
  FROM players u JOIN races r ON u.race_id = r.race_id
  GROUP BY r.race
)
SELECT race,
       CAST(n AS BIGINT) AS total_users,
       CAST(payers AS BIGINT) AS payer_users,
       CASE WHEN known = 0 THEN NULL
            ELSE CAST((200 * CAST(payers AS HUGEINT) + known) // (2 * known) AS DOUBLE) / 100 END AS share_payer_users
FROM g
ORDER BY total_users DESC
