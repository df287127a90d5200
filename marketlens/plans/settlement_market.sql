-- Settlements outside the metro with at least 20 trimmed listings; shares of apartments and open plans over all settlements.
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
  SELECT t.*, a.days_exposition, a.last_price, c.city
  FROM trimmed t JOIN adverts a ON t.id = a.id JOIN cities c ON t.city_id = c.city_id
  WHERE c.city <> 'Санкт-Петербург'
),
g AS (
  SELECT city, count(*) AS n, count(days_exposition) AS removed,
         avg(last_price / nullif(total_area, 0)) AS unit, avg(total_area) AS area,
         CAST(sum(is_apartment) AS HUGEINT) AS apt, CAST(sum(open_plan) AS HUGEINT) AS op,
         CAST(round(sum(days_exposition) * 100) AS HUGEINT) AS days100, avg(days_exposition) AS mean_days
  FROM sel GROUP BY city
),
t AS (SELECT *, sum(apt) OVER () AS tapt, sum(op) OVER () AS top FROM g)
SELECT city, CAST(n AS BIGINT) AS count_advert, CAST(removed AS BIGINT) AS removal_advert,
       CAST((200 * CAST(removed AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS share_removal_advert,
       round_even(unit, 0) AS avg_cost_per_square_meter, round_even(area, 0) AS avg_total_area,
       CASE WHEN tapt = 0 THEN NULL ELSE CAST((200 * apt + tapt) // (2 * tapt) AS DOUBLE) / 100 END AS share_is_apartment,
       CASE WHEN top = 0 THEN NULL ELSE CAST((200 * op + top) // (2 * top) AS DOUBLE) / 100 END AS share_open_plan,
       CASE WHEN removed = 0 THEN NULL ELSE CAST((2 * days100 + removed) // (2 * removed) AS DOUBLE) / 100 END AS avg_days_exposition,
       CASE WHEN mean_days BETWEEN 1 AND 30 THEN 'до месяца'
            WHEN mean_days BETWEEN 31 AND 90 THEN 'от 1 до 3 месяцев'
            WHEN mean_days BETWEEN 91 AND 180 THEN 'от 3 до 6 месяцев'
            WHEN mean_days > 180 THEN 'от 6 месяцев и более'
            ELSE 'в продаже' END AS sales_period
FROM t WHERE n >= 20
ORDER BY count_advert DESC
