-- Listings on sale from before 2019-07-01 to past 2019-07-31, by region and price cut in between: those removed in the 90 days after.
WITH latest AS (
  SELECT id, days_exposition,
         row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM advert_changes
),
lowest AS (
  SELECT id, min(last_price) AS price FROM advert_changes
  WHERE changed_at >= TIMESTAMP '2019-07-01' AND changed_at < TIMESTAMP '2019-07-31' GROUP BY id
),
sel AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
         coalesce(w.price < a.last_price, false) AS price_cut,
         a.first_day_exposition + CAST(round_even(
           CASE WHEN l.id IS NULL THEN a.days_exposition ELSE l.days_exposition END, 0) AS INT) - DATE '2019-07-31' AS wait
  FROM adverts a JOIN flats f ON a.id = f.id
  LEFT JOIN latest l ON a.id = l.id AND l.rn = 1
  LEFT JOIN lowest w ON a.id = w.id
  LEFT JOIN cities c ON f.city_id = c.city_id
  WHERE a.first_day_exposition < DATE '2019-07-01'
),
g AS (
  SELECT region, price_cut, count(*) AS n, count(*) FILTER (wait < 90) AS sold,
         median(wait) FILTER (wait < 90) AS median_days, sum(wait) FILTER (wait < 90) AS days
  FROM sel WHERE wait IS NULL OR wait >= 0 GROUP BY region, price_cut
)
SELECT region, price_cut, CAST(n AS BIGINT) AS listings, CAST(sold AS BIGINT) AS sold,
       CAST(sold AS DOUBLE) / n AS sold_share, median_days,
       CASE WHEN sold = 0 THEN NULL ELSE CAST((200 * days + sold) // (2 * sold) AS DOUBLE) / 100 END AS avg_days
FROM g
