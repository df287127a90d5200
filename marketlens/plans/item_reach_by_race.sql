-- Per (race id, item code): buyers, sales, and share of the race's buyers reached.
WITH s AS (
  SELECT u.race_id, e.item_code, e.id
  FROM purchases e JOIN players u ON e.id = u.id
  WHERE e.amount > 0
),
per AS (
  SELECT race_id, item_code, count(DISTINCT id) AS buyers, count(*) AS n FROM s GROUP BY race_id, item_code
),
rb AS (SELECT race_id, count(DISTINCT id) AS rbuyers FROM s GROUP BY race_id)
SELECT per.race_id, per.item_code,
       CAST(per.buyers AS BIGINT) AS buyers,
       CAST(per.n AS BIGINT) AS purchases,
       CAST(per.buyers AS DOUBLE) / rb.rbuyers AS reach
FROM per JOIN rb ON per.race_id IS NOT DISTINCT FROM rb.race_id
