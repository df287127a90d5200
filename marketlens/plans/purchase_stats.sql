-- Seven amount statistics; mean and median exact, rounded to 2 places halves away from zero.
WITH a AS (
  SELECT count(*) AS cnt, sum(amount) AS s, max(amount) AS mx, min(amount) AS mn,
         count(amount) AS known, stddev_samp(CAST(amount AS DOUBLE)) AS sd
  FROM purchases
),
ranked AS (
  SELECT CAST(amount * 100 AS HUGEINT) AS cents,
         row_number() OVER (ORDER BY amount) AS rn,
         count(*) OVER () AS n
  FROM purchases WHERE amount IS NOT NULL
),
mid AS (
  -- twice the median, in cents: the two middle values added (the same value twice for odd n)
  SELECT sum(cents) * (CASE WHEN max(n) % 2 = 1 THEN 2 ELSE 1 END) AS twice
  FROM ranked WHERE rn IN ((n + 1) // 2, n // 2 + 1)
)
SELECT CAST(cnt AS BIGINT) AS count_amount,
       CAST(s AS DECIMAL(22,2)) AS sum_amount,
       mx AS max_amount,
       mn AS min_amount,
       CASE WHEN known = 0 THEN NULL ELSE
         CAST(sign(CAST(s * 100 AS HUGEINT)) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + known) // (2 * known)) AS DOUBLE) / 100
       END AS avg_amount,
       CAST(sign(twice) * ((abs(twice) + 1) // 2) AS DOUBLE) / 100 AS median_amount,
       round(sd, 2) AS stddev_amount
FROM a, mid
