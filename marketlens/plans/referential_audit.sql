-- Per reference: non-NULL references, those pointing nowhere, and their distinct values.
WITH refs AS (
  SELECT 'purchases.id→players.id' AS "check", p.id AS v, p.id IN (SELECT id FROM players WHERE id IS NOT NULL) AS found FROM purchases p WHERE p.id IS NOT NULL
  UNION ALL SELECT 'purchases.item_code→item_catalog.item_code', item_code, item_code IN (SELECT item_code FROM item_catalog WHERE item_code IS NOT NULL) FROM purchases WHERE item_code IS NOT NULL
  UNION ALL SELECT 'players.race_id→races.race_id', race_id, race_id IN (SELECT race_id FROM races WHERE race_id IS NOT NULL) FROM players WHERE race_id IS NOT NULL
  UNION ALL SELECT 'flats.city_id→cities.city_id', city_id, city_id IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL) FROM flats WHERE city_id IS NOT NULL
  UNION ALL SELECT 'flats.type_id→place_types.type_id', type_id, type_id IN (SELECT type_id FROM place_types WHERE type_id IS NOT NULL) FROM flats WHERE type_id IS NOT NULL
  UNION ALL SELECT 'adverts.id→flats.id', id, id IN (SELECT id FROM flats WHERE id IS NOT NULL) FROM adverts WHERE id IS NOT NULL
  UNION ALL SELECT 'flats.id→adverts.id', id, id IN (SELECT id FROM adverts WHERE id IS NOT NULL) FROM flats WHERE id IS NOT NULL
  UNION ALL SELECT 'advert_changes.id→adverts.id', id, id IN (SELECT id FROM adverts WHERE id IS NOT NULL) FROM advert_changes WHERE id IS NOT NULL
)
SELECT "check",
       CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE NOT found) AS BIGINT) AS orphans,
       CAST(count(DISTINCT v) FILTER (WHERE NOT found) AS BIGINT) AS orphan_values
FROM refs GROUP BY "check"
