-- Catalogue items with no sale at a positive amount.
SELECT i.item_code, i.game_items
FROM item_catalog i
WHERE NOT EXISTS (SELECT 1 FROM purchases e WHERE e.item_code = i.item_code AND e.amount > 0)
