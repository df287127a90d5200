-- Sold town listings per (period, region): counts, exact shares, rounded means, ranked rooms mode, medians.
WITH fences AS (
  SELECT
    (SELECT v FROM (SELECT total_area AS v, row_number() OVER (ORDER BY total_area) AS rn, count(*) OVER () AS n
                    FROM flats WHERE total_area IS NOT NULL) WHERE rn = greatest(ceil(0.99 * n), 1)) AS total_area_limit,
    (SELECT v FROM (SELECT rooms AS v, row_number() OVER (ORDER BY rooms) AS rn, count(*) OVER () AS n
                    FROM flats WHERE rooms IS NOT NULL) WHERE rn = greatest(ceil(0.99 * n), 1)) AS rooms_limit,
    (SELECT v FROM (SELECT balcony AS v, row_number() OVER (ORDER BY balcony) AS rn, count(*) OVER () AS n
                    FROM flats WHERE balcony IS NOT NULL) WHERE rn = greatest(ceil(0.99 * n), 1)) AS balcony_limit,
    (SELECT v FROM (SELECT ceiling_height AS v, row_number() OVER (ORDER BY ceiling_height) AS rn, count(*) OVER () AS n
                    FROM flats WHERE ceiling_height IS NOT NULL) WHERE rn = greatest(ceil(0.99 * n), 1)) AS ceiling_height_limit_h,
    (SELECT v FROM (SELECT ceiling_height AS v, row_number() OVER (ORDER BY ceiling_height) AS rn, count(*) OVER () AS n
                    FROM flats WHERE ceiling_height IS NOT NULL) WHERE rn = greatest(ceil(0.01 * n), 1)) AS ceiling_height_limit_l
),
trimmed AS (
  SELECT f.* FROM flats f, fences x
  WHERE f.total_area < x.total_area_limit
    AND (f.rooms IS NULL OR f.rooms < x.rooms_limit)
    AND (f.balcony IS NULL OR f.balcony < x.balcony_limit)
    AND (f.ceiling_height IS NULL OR (f.ceiling_height > x.ceiling_height_limit_l AND f.ceiling_height < x.ceiling_height_limit_h))
),
cat AS (
  SELECT t.*, a.days_exposition, a.last_price,
         CASE WHEN days_exposition BETWEEN 1 AND 30 THEN 'до месяца'
            WHEN days_exposition BETWEEN 31 AND 90 THEN 'от 1 до 3 месяцев'
            WHEN days_exposition BETWEEN 91 AND 180 THEN 'от 3 до 6 месяцев'
            WHEN days_exposition > 180 THEN 'от 6 месяцев и более' END AS sales_period,
         CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region
  FROM trimmed t JOIN adverts a ON t.id = a.id
  LEFT JOIN cities c ON t.city_id = c.city_id
  LEFT JOIN place_types p ON t.type_id = p.type_id
  WHERE p.type = 'город' AND a.days_exposition IS NOT NULL
),
modes AS (
  SELECT sales_period, region, rooms,
         row_number() OVER (PARTITION BY sales_period, region ORDER BY count(*) DESC, rooms) AS r
  FROM cat WHERE rooms IS NOT NULL GROUP BY sales_period, region, rooms
),
g AS (
  SELECT sales_period, region, count(*) AS n,
         avg(last_price / nullif(total_area, 0)) AS unit, avg(total_area) AS area,
         median(rooms) AS median_rooms, median(balcony) AS median_balcony, median(floors_total) AS median_floors_total,
         median(parks_around3000) AS median_parks_around3000, median(ponds_around3000) AS median_ponds_around3000,
         CAST(sum(is_apartment) AS HUGEINT) AS apt, CAST(sum(open_plan) AS HUGEINT) AS op
  FROM cat GROUP BY sales_period, region
),
tot AS (SELECT sum(n) AS tn, sum(apt) AS tapt, sum(op) AS top FROM g)
SELECT g.sales_period, g.region, CAST(g.n AS BIGINT) AS count_advert,
       CAST((200 * CAST(g.n AS HUGEINT) + tn) // (2 * tn) AS DOUBLE) / 100 AS share_advert,
       round_even(unit, 0) AS avg_cost_per_square_meter,
       round_even(area, 0) AS avg_total_area,
       m.rooms AS mode_rooms,
       CAST(median_rooms AS DOUBLE) AS median_rooms, CAST(median_balcony AS DOUBLE) AS median_balcony,
       CAST(median_floors_total AS DOUBLE) AS median_floors_total,
       CAST(median_parks_around3000 AS DOUBLE) AS median_parks_around3000,
       CAST(median_ponds_around3000 AS DOUBLE) AS median_ponds_around3000,
       CASE WHEN tapt = 0 THEN NULL ELSE CAST((200 * apt + tapt) // (2 * tapt) AS DOUBLE) / 100 END AS share_is_apartment,
       CASE WHEN top = 0 THEN NULL ELSE CAST((200 * op + top) // (2 * top) AS DOUBLE) / 100 END AS share_open_plan
FROM g CROSS JOIN tot
LEFT JOIN modes m ON g.sales_period = m.sales_period AND g.region = m.region AND m.r = 1
ORDER BY g.sales_period NULLS LAST
