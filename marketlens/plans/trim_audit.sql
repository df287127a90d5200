-- Per trim rule: fences, NULL values, rejected flats, and flats passing every rule.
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
k AS (SELECT count(*) AS kept FROM trimmed),
f AS (SELECT flats.*, fences.* FROM flats, fences)
SELECT 'total_area' AS rule, CAST(NULL AS DOUBLE) AS lower_fence, CAST(max(total_area_limit) AS DOUBLE) AS upper_fence,
       CAST(count(*) FILTER (WHERE total_area IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE NOT coalesce(total_area < total_area_limit, false)) AS BIGINT) AS rejected,
       CAST(max(k.kept) AS BIGINT) AS kept_by_all
FROM f, k
UNION ALL
SELECT 'rooms', NULL, CAST(max(rooms_limit) AS DOUBLE),
       CAST(count(*) FILTER (WHERE rooms IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE rooms IS NOT NULL AND NOT coalesce(rooms < rooms_limit, false)) AS BIGINT),
       CAST(max(k.kept) AS BIGINT)
FROM f, k
UNION ALL
SELECT 'balcony', NULL, CAST(max(balcony_limit) AS DOUBLE),
       CAST(count(*) FILTER (WHERE balcony IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE balcony IS NOT NULL AND NOT coalesce(balcony < balcony_limit, false)) AS BIGINT),
       CAST(max(k.kept) AS BIGINT)
FROM f, k
UNION ALL
SELECT 'ceiling_height', CAST(max(ceiling_height_limit_l) AS DOUBLE), CAST(max(ceiling_height_limit_h) AS DOUBLE),
       CAST(count(*) FILTER (WHERE ceiling_height IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE ceiling_height IS NOT NULL AND NOT coalesce(ceiling_height > ceiling_height_limit_l AND ceiling_height < ceiling_height_limit_h, false)) AS BIGINT),
       CAST(max(k.kept) AS BIGINT)
FROM f, k
