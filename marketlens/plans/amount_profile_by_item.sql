-- Amount statistics per item code over every row; exact mean and median, unrounded.
WITH ranked AS (
  SELECT item_code, amount,
         row_number() OVER (PARTITION BY item_code ORDER BY amount) AS rn,
         count(*) OVER (PARTITION BY item_code) AS n
  FROM purchases WHERE amount IS NOT NULL
),
med AS (
  SELECT item_code,
         CAST(sum(amount) AS DOUBLE) / count(*) AS median_amount
  FROM ranked WHERE rn IN ((n + 1) // 2, n // 2 + 1)
  GROUP BY item_code
),
a AS (
  SELECT item_code, count(*) AS cnt, sum(amount) AS s, max(amount) AS mx, min(amount) AS mn,
         count(amount) AS known, stddev_samp(CAST(amount AS DOUBLE)) AS sd
  FROM purchases GROUP BY item_code
)
SELECT a.item_code,
       CAST(cnt AS BIGINT) AS count_amount,
       CAST(s AS DECIMAL(22,2)) AS sum_amount,
       mx AS max_amount, mn AS min_amount,
       CAST(s AS DOUBLE) / known AS avg_amount,
       med.median_amount,
       sd AS stddev_amount
FROM a LEFT JOIN med ON a.item_code IS NOT DISTINCT FROM med.item_code
