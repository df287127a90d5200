-- Per calendar month: town listings published, removed, and the median unit price of the new ones.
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
  SELECT t.*, a.first_day_exposition, a.days_exposition, a.last_price,
         CAST(a.first_day_exposition + CAST(round_even(a.days_exposition, 0) AS INTEGER) AS DATE) AS removal
  FROM trimmed t JOIN adverts a ON t.id = a.id JOIN place_types p ON t.type_id = p.type_id WHERE p.type = 'город'
),
posted AS (
  SELECT CAST(date_trunc('month', first_day_exposition) AS DATE) AS month, count(*) AS postings,
         median(last_price / nullif(total_area, 0)) AS median_unit_price
  FROM sel GROUP BY 1
),
removed AS (SELECT CAST(date_trunc('month', removal) AS DATE) AS month, count(*) AS removals FROM sel WHERE removal IS NOT NULL GROUP BY 1)
SELECT coalesce(p.month, r.month) AS month, CAST(coalesce(p.postings, 0) AS BIGINT) AS postings,
       CAST(coalesce(r.removals, 0) AS BIGINT) AS removals, p.median_unit_price
FROM posted p FULL JOIN removed r ON p.month = r.month
