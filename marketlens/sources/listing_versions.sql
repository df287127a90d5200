-- Every distinct state of each listing in time order: as published, then as its changes left it.
WITH changes AS (
  SELECT id, changed_at, arg_max(struct_pack(p := last_price, d := days_exposition), change_id) AS state
  FROM advert_changes WHERE id IN (SELECT id FROM adverts) GROUP BY id, changed_at
),
states AS (
  SELECT id, CAST(NULL AS TIMESTAMP) AS began, last_price, days_exposition FROM adverts
  UNION ALL SELECT id, changed_at, state.p, state.d FROM changes
),
marked AS (
  SELECT *, began IS NULL OR last_price IS DISTINCT FROM lag(last_price) OVER w
            OR days_exposition IS DISTINCT FROM lag(days_exposition) OVER w AS begins
  FROM states WINDOW w AS (PARTITION BY id ORDER BY began NULLS FIRST)
)
SELECT id, CAST(row_number() OVER w AS INT) AS version, last_price, days_exposition, began AS valid_from, lead(began) OVER w AS valid_to
FROM marked WHERE begins WINDOW w AS (PARTITION BY id ORDER BY began NULLS FIRST)
