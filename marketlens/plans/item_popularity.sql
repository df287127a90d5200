-- Every catalogue item: sales (0 if none), share of all sales, share of all buyers reached.
WITH s AS (SELECT * FROM purchases WHERE amount > 0),
stat AS (
  SELECT item_code, count(*) AS count_pay, count(DISTINCT id) AS buyers FROM s GROUP BY item_code
),
tot AS (SELECT count(*) AS all_sales, count(DISTINCT id) AS all_buyers FROM s)
SELECT i.item_code,
       i.game_items,
       CAST(coalesce(stat.count_pay, 0) AS BIGINT) AS count_pay,
       CAST(stat.count_pay AS DOUBLE) / tot.all_sales AS share_per_item,
       CAST(stat.buyers AS DOUBLE) / tot.all_buyers AS share_users_pay_item
FROM item_catalog i
LEFT JOIN stat ON i.item_code = stat.item_code
CROSS JOIN tot
ORDER BY count_pay DESC
