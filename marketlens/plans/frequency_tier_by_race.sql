-- The purchase-frequency tiers split by race id; mean of the buyers' mean gaps, unrounded.
WITH s AS (
  SELECT id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM purchases WHERE amount > 0
),
per AS (
  SELECT id, count(*) AS n, CAST(max(day) - min(day) AS DOUBLE) / (count(*) - 1) AS mean_gap
  FROM s WHERE day IS NOT NULL GROUP BY id HAVING count(*) >= 25
),
tiers AS (SELECT *, ntile(3) OVER (ORDER BY mean_gap, id) AS tier FROM per)
SELECT CASE tier WHEN 1 THEN 'высокая частота' WHEN 2 THEN 'умеренная частота' WHEN 3 THEN 'низкая частота' END AS rank_day,
       u.race_id,
       CAST(count(*) AS BIGINT) AS count_id,
       CAST(sum(u.payer) AS BIGINT) AS count_payer_users,
       avg(t.mean_gap) AS avg_count_day_per_user
FROM tiers t LEFT JOIN players u ON t.id = u.id
GROUP BY tier, u.race_id
