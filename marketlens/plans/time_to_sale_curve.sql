-- Kaplan-Meier share of town flats still unsold, per region and day count at which one sold, as known on 2019-07-01.
WITH fences AS (
  SELECT quantile_disc(total_area, 0.99) AS area, quantile_disc(rooms, 0.99) AS rooms, quantile_disc(balcony, 0.99) AS balcony,
         quantile_disc(ceiling_height, 0.99) AS high, quantile_disc(ceiling_height, 0.01) AS low
  FROM flats
),
seen AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
         a.first_day_exposition AS posted,
         a.first_day_exposition + CAST(round_even(a.days_exposition, 0) AS INT) AS removed
  FROM fences x, flats f JOIN adverts a ON a.id = f.id JOIN place_types t ON t.type_id = f.type_id
  LEFT JOIN cities c ON c.city_id = f.city_id
  WHERE t.type = 'город' AND a.first_day_exposition < DATE '2019-07-01' AND f.total_area < x.area
    AND (f.rooms IS NULL OR f.rooms < x.rooms) AND (f.balcony IS NULL OR f.balcony < x.balcony)
    AND (f.ceiling_height IS NULL OR (f.ceiling_height > x.low AND f.ceiling_height < x.high))
),
times AS (
  SELECT region, coalesce(removed < DATE '2019-07-01', false) AS sold,
         CASE WHEN removed < DATE '2019-07-01' THEN removed ELSE DATE '2019-07-01' END - posted AS days
  FROM seen
),
per_day AS (
  SELECT region, days, count(*) FILTER (sold) AS sold,
         sum(count(*)) OVER (PARTITION BY region ORDER BY days DESC) AS at_risk
  FROM times WHERE days >= 0 GROUP BY region, days
)
SELECT region, CAST(days AS INT) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(sold AS BIGINT) AS sold,
       product(1 - CAST(sold AS DOUBLE) / at_risk) OVER (PARTITION BY region ORDER BY days) AS share_unsold
FROM per_day WHERE sold > 0
