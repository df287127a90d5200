-- The ten most bought item codes by positive purchases, ties to the lower code, with catalogue names.
WITH per_item AS (
  SELECT item_code, count(*) AS purchases, count(DISTINCT id) AS buyers
  FROM purchases WHERE amount > 0 AND item_code IS NOT NULL GROUP BY item_code
),
ranked AS (SELECT *, row_number() OVER (ORDER BY purchases DESC, item_code) AS item_rank FROM per_item)
SELECT CAST(r.item_rank AS INTEGER) AS item_rank, r.item_code, c.game_items,
       CAST(r.purchases AS BIGINT) AS purchases, CAST(r.buyers AS BIGINT) AS buyers
FROM ranked r LEFT JOIN item_catalog c ON r.item_code = c.item_code
WHERE r.item_rank <= 10
