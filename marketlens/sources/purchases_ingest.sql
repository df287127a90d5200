-- Every purchase whose date text names a real day, with that day; repeats kept.
WITH s AS (
  SELECT id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
         item_code, amount, received_at
  FROM purchases
)
SELECT * FROM s WHERE day IS NOT NULL
