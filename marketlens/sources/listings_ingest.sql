-- Every listing that has a flat, with the flat's attributes and the place names.
SELECT a.id, a.first_day_exposition, a.days_exposition, a.last_price,
       CAST(a.first_day_exposition + CAST(round_even(a.days_exposition, 0) AS INTEGER) AS DATE) AS removal_day,
       f.city_id, c.city, f.type_id, t.type, f.total_area, f.rooms, f.balcony, f.ceiling_height,
       f.floors_total, f.floor, f.is_apartment, f.open_plan, f.parks_around3000, f.ponds_around3000
FROM adverts a
JOIN flats f ON a.id = f.id
LEFT JOIN cities c ON f.city_id = c.city_id
LEFT JOIN place_types t ON f.type_id = t.type_id
