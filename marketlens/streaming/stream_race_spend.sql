-- Per player race id: positive purchases of known players, their spend and distinct buyers.
SELECT p.race_id, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(e.amount) AS DECIMAL(22,2)) AS spend,
       CAST(count(DISTINCT e.id) AS BIGINT) AS buyers
FROM purchases e JOIN players p ON e.id = p.id
WHERE e.amount > 0 GROUP BY p.race_id
