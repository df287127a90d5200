-- Per listing with changes: distinct changes, published price, latest change's price and their ratio, removal state.
WITH ch AS (SELECT DISTINCT change_id, id, changed_at, last_price, days_exposition FROM advert_changes WHERE id IN (SELECT id FROM adverts)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn, count(*) OVER (PARTITION BY id) AS changes
  FROM ch
)
SELECT a.id, CAST(r.changes AS BIGINT) AS changes, a.last_price AS first_price, r.last_price AS latest_price,
       CASE WHEN a.last_price IS NULL OR a.last_price = 0 OR r.last_price IS NULL THEN NULL ELSE r.last_price / a.last_price END AS price_ratio,
       r.days_exposition IS NOT NULL AS removed
FROM adverts a JOIN ranked r ON a.id = r.id AND r.rn = 1
