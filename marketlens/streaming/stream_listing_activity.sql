WITH latest AS (
    SELECT id, days_exposition FROM advert_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), listings AS (
    SELECT c.city_id, c.city, a.first_day_exposition AS posted,
        posted + round_even(CASE WHEN l.id IS NULL THEN a.days_exposition ELSE l.days_exposition END, 0)::INTEGER AS removed
    FROM adverts a LEFT JOIN latest l ON l.id = a.id LEFT JOIN flats f ON f.id = a.id LEFT JOIN cities c ON c.city_id = f.city_id
)
SELECT city_id, city, day, sum(posting)::BIGINT AS postings, sum(removal)::BIGINT AS removals
FROM (
    SELECT city_id, city, posted AS day, 1 AS posting, 0 AS removal FROM listings
    UNION ALL SELECT city_id, city, removed, 0, 1 FROM listings WHERE removed IS NOT NULL
)
GROUP BY city_id, city, day
