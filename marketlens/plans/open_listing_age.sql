-- Listings still open on 2019-07-01 (published before it, no days on market), per region: count and age.
WITH sel AS (
  SELECT DATE '2019-07-01' - a.first_day_exposition AS age, CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region
  FROM adverts a JOIN flats f ON a.id = f.id LEFT JOIN cities c ON f.city_id = c.city_id
  WHERE a.days_exposition IS NULL AND a.first_day_exposition < DATE '2019-07-01'
)
SELECT region, CAST(count(*) AS BIGINT) AS open_listings, CAST(median(age) AS DOUBLE) AS median_age_days,
       CAST(max(age) AS INTEGER) AS max_age_days, CAST(count(*) FILTER (WHERE age > 180) AS BIGINT) AS over_180
FROM sel GROUP BY region
