-- Buyers in 100 NTILE spend bands; each band's share and the cumulative share of spend.
WITH per AS (SELECT id, sum(amount) AS spend FROM purchases WHERE amount > 0 GROUP BY id),
b AS (SELECT *, ntile(100) OVER (ORDER BY spend DESC, id) AS band FROM per),
g AS (SELECT band, count(*) AS buyers, sum(spend) AS spend FROM b GROUP BY band)
SELECT CAST(band AS INTEGER) AS band, CAST(buyers AS BIGINT) AS buyers, CAST(spend AS DECIMAL(22,2)) AS spend,
       CAST(spend AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE) AS spend_share,
       CAST(sum(spend) OVER (ORDER BY band) AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE) AS cumulative_share
FROM g
