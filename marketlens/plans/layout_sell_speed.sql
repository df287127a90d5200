-- Sold town listings per (region, open plan): count, median and mean days on market, share sold within 90 days.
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
sel AS (
  SELECT t.*, a.days_exposition, CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region
  FROM trimmed t JOIN adverts a ON t.id = a.id LEFT JOIN cities c ON t.city_id = c.city_id
  JOIN place_types p ON t.type_id = p.type_id WHERE p.type = 'город' AND a.days_exposition IS NOT NULL
),
g AS (
  SELECT region, open_plan, count(*) AS sold, median(days_exposition) AS median_days,
         CAST(round(sum(days_exposition) * 100) AS HUGEINT) AS days100,
         count(*) FILTER (WHERE days_exposition <= 90) AS quick
  FROM sel GROUP BY region, open_plan
)
SELECT region, open_plan, CAST(sold AS BIGINT) AS sold, median_days,
       CAST((2 * days100 + sold) // (2 * sold) AS DOUBLE) / 100 AS avg_days,
       CAST(quick AS DOUBLE) / sold AS share_within_90
FROM g
