-- Frequent buyers (>= 25 dated sales) in three NTILE tiers by mean gap, then id; profile per tier.
WITH s AS (
  SELECT id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM purchases WHERE amount > 0
),
g AS (
  SELECT id, day - lag(day) OVER (PARTITION BY id ORDER BY day) AS gap
  FROM s WHERE day IS NOT NULL
),
per AS (
  SELECT id, count(*) AS n, avg(gap) AS mean_gap FROM g GROUP BY id HAVING count(*) >= 25
),
tiers AS (
  SELECT *, ntile(3) OVER (ORDER BY mean_gap, id) AS tier FROM per
),
j AS (
  SELECT t.*, u.payer FROM tiers t LEFT JOIN players u ON t.id = u.id
),
agg AS (
  SELECT tier, count(*) AS cnt, sum(payer) AS payers, sum(n) AS sales, avg(mean_gap) AS gap
  FROM j GROUP BY tier
)
SELECT CASE tier WHEN 1 THEN 'высокая частота' WHEN 2 THEN 'умеренная частота' WHEN 3 THEN 'низкая частота' END AS rank_day,
       CAST(cnt AS BIGINT) AS count_id,
       CAST(payers AS BIGINT) AS count_payer_users,
       CAST((200 * CAST(payers AS HUGEINT) + cnt) // (2 * cnt) AS DOUBLE) / 100 AS share_payer_users,
       CAST((200 * CAST(sales AS HUGEINT) + cnt) // (2 * cnt) AS DOUBLE) / 100 AS avg_count_amount_per_user,
       round(gap, 2) AS avg_count_day_per_user
FROM agg
