WITH owned AS (
    SELECT DISTINCT id, item_code FROM purchases
    WHERE amount > 0 AND item_code IN (SELECT item_code FROM item_catalog)
), buyers AS (
    SELECT item_code, count(*) AS n FROM owned GROUP BY item_code
), likeness AS (
    SELECT a.item_code AS item, b.item_code AS other, count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) AS likeness
    FROM owned a JOIN owned b ON a.id = b.id AND a.item_code <> b.item_code
    JOIN buyers x ON x.item_code = a.item_code JOIN buyers y ON y.item_code = b.item_code
    GROUP BY a.item_code, b.item_code
), scores AS (
    SELECT o.id, l.other AS item_code, round(sum(l.likeness), 6) AS score
    FROM owned o JOIN likeness l ON l.item = o.item_code
    WHERE NOT EXISTS (SELECT 1 FROM owned h WHERE h.id = o.id AND h.item_code = l.other)
    GROUP BY o.id, l.other
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, item_code) AS offer_rank FROM scores WHERE score > 0
)
SELECT id, offer_rank::INTEGER AS offer_rank, item_code, game_items, score
FROM ranked JOIN item_catalog USING (item_code)
WHERE offer_rank <= 5
