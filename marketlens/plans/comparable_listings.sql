WITH points AS (
    SELECT a.*, f.city_id, total_area / 10 AS x0, rooms AS x1, floors_total / 5.0 AS x2, (first_day_exposition - DATE '1970-01-01') / 365.0 AS x3
    FROM adverts a JOIN flats f ON a.id = f.id
    WHERE city_id IN (SELECT city_id FROM cities) AND total_area IS NOT NULL AND rooms IS NOT NULL AND floors_total IS NOT NULL
), pairs AS (
    SELECT o.id, s.id AS match_id, s.last_price AS match_price,
        round(sqrt((o.x0 - s.x0)**2 + (o.x1 - s.x1)**2 + (o.x2 - s.x2)**2 + (o.x3 - s.x3)**2), 6) AS distance
    FROM points o JOIN points s ON s.city_id = o.city_id
    WHERE o.days_exposition IS NULL AND s.days_exposition IS NOT NULL AND s.last_price IS NOT NULL
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance, match_id)::INTEGER AS match_rank, match_id, distance, match_price
FROM pairs
QUALIFY match_rank <= 5
