-- Every listing after its latest change (greatest changed_at, then change_id), NULLs included; copies count once.
WITH ch AS (SELECT DISTINCT change_id, id, changed_at, last_price, days_exposition FROM advert_changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS changes
  FROM ch
),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT a.id, a.first_day_exposition,
       CASE WHEN l.id IS NULL THEN a.days_exposition ELSE l.days_exposition END AS days_exposition,
       CASE WHEN l.id IS NULL THEN a.last_price ELSE l.last_price END AS last_price,
       CAST(coalesce(l.changes, 0) AS BIGINT) AS changes
FROM adverts a LEFT JOIN latest l ON a.id = l.id
