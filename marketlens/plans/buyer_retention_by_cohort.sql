-- Per first-purchase month and each later month: buyers active, cohort size and their ratio.
WITH s AS (
  SELECT id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                  THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM purchases WHERE amount > 0
),
a AS (SELECT DISTINCT id, CAST(date_trunc('month', day) AS DATE) AS month FROM s WHERE day IS NOT NULL),
f AS (SELECT id, min(month) AS cohort_month FROM a GROUP BY id),
sp AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_after FROM a JOIN f USING (id)),
g AS (SELECT cohort_month, months_after, count(*) AS buyers FROM sp GROUP BY cohort_month, months_after)
SELECT g.cohort_month, g.months_after, CAST(g.buyers AS BIGINT) AS buyers, CAST(z.buyers AS BIGINT) AS cohort_buyers,
       CAST(g.buyers AS DOUBLE) / z.buyers AS retention
FROM g JOIN g z ON g.cohort_month = z.cohort_month AND z.months_after = 0
