-- Month-of-year postings against real removals (publication day plus days on market, halves to even).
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
), sel AS (
  SELECT t.*, a.first_day_exposition, a.days_exposition, a.last_price
  FROM trimmed t JOIN adverts a ON t.id = a.id LEFT JOIN place_types p ON t.type_id = p.type_id
  WHERE p.type = 'город' AND a.first_day_exposition BETWEEN DATE '2015-01-01' AND DATE '2018-12-31'
),
post AS (
  SELECT CAST(month(first_day_exposition) AS INTEGER) AS number_month, count(*) AS n,
         avg(last_price / nullif(total_area, 0)) AS unit, avg(total_area) AS area
  FROM sel GROUP BY 1
),
rem AS (
  SELECT CAST(month(removal) AS INTEGER) AS number_month, count(*) AS n,
         avg(last_price / nullif(total_area, 0)) AS unit, avg(total_area) AS area
  FROM (SELECT *, first_day_exposition + CAST(round_even(days_exposition, 0) AS INTEGER) AS removal FROM sel WHERE days_exposition IS NOT NULL) r GROUP BY 1
),
p2 AS (
  SELECT 'продавцы' AS tag, number_month, n,
         CAST((200 * CAST(n AS HUGEINT) + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 AS share,
         round_even(unit, 0) AS unit, round_even(area, 0) AS area,
         CAST(row_number() OVER (ORDER BY n DESC, number_month) AS INTEGER) AS rk
  FROM post
),
r2 AS (
  SELECT 'покупатели' AS tag, number_month, n,
         CAST((200 * CAST(n AS HUGEINT) + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 AS share,
         round_even(unit, 0) AS unit, round_even(area, 0) AS area,
         CAST(row_number() OVER (ORDER BY n DESC, number_month) AS INTEGER) AS rk
  FROM rem
)
SELECT p2.tag AS posting_tag, p2.number_month AS posting_number_month, CAST(p2.n AS BIGINT) AS posting_count_advert,
       p2.share AS posting_share_advert, p2.unit AS posting_avg_cost_per_square_meter, p2.area AS posting_avg_total_area,
       p2.rk AS posting_rank_month,
       r2.tag AS removal_tag, r2.number_month AS removal_number_month, CAST(r2.n AS BIGINT) AS removal_count_advert,
       r2.share AS removal_share_advert, r2.unit AS removal_avg_cost_per_square_meter, r2.area AS removal_avg_total_area,
       r2.rk AS removal_rank_month
FROM p2 FULL JOIN r2 ON p2.number_month = r2.number_month
