WITH changes AS (
    SELECT DISTINCT ON (change_id) * FROM advert_changes WHERE id IN (SELECT id FROM adverts)
), states AS (
    SELECT id, NULL::TIMESTAMP AS moment, 0::BIGINT AS change_id, last_price, days_exposition FROM adverts
    UNION ALL SELECT id, changed_at, change_id, last_price, days_exposition FROM changes
), daily AS (
    SELECT id, moment::DATE AS day, last_price, days_exposition FROM states
    QUALIFY row_number() OVER (PARTITION BY id, moment::DATE ORDER BY moment DESC, change_id DESC) = 1
), spans AS (
    SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day NULLS FIRST) AS next FROM daily
), days AS (
    SELECT unnest(generate_series((SELECT min(first_day_exposition) FROM adverts)::TIMESTAMP, TIMESTAMP '2019-12-31', INTERVAL 1 DAY))::DATE AS day
)
SELECT c.city_id, c.city, d.day, count(*) AS on_sale, avg(s.last_price / nullif(f.total_area, 0)) AS mean_unit_price
FROM spans s JOIN adverts a ON a.id = s.id
JOIN days d ON d.day >= a.first_day_exposition AND (s.day IS NULL OR d.day >= s.day) AND (s.next IS NULL OR d.day < s.next)
    AND (s.days_exposition IS NULL OR d.day < a.first_day_exposition + round_even(s.days_exposition, 0)::INTEGER)
LEFT JOIN flats f ON f.id = s.id LEFT JOIN cities c ON c.city_id = f.city_id
GROUP BY c.city_id, c.city, d.day
