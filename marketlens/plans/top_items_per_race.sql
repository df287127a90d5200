-- The three most sold items per race, ties to the lower item code.
WITH per AS (
  SELECT u.race_id, e.item_code, count(*) AS n, count(DISTINCT e.id) AS buyers
  FROM purchases e JOIN players u ON e.id = u.id
  WHERE e.amount > 0 AND e.item_code IS NOT NULL AND u.race_id IS NOT NULL
  GROUP BY u.race_id, e.item_code
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY n DESC, item_code) AS item_rank FROM per
)
SELECT race_id, CAST(item_rank AS INTEGER) AS item_rank, item_code,
       CAST(n AS BIGINT) AS purchases, CAST(buyers AS BIGINT) AS buyers
FROM r WHERE item_rank <= 3
