-- Players, payers and payer rate per race id; NULL and unknown race ids kept.
SELECT u.race_id, max(r.race) AS race,
       CAST(count(*) AS BIGINT) AS players,
       CAST(sum(u.payer) AS BIGINT) AS payers,
       CAST(avg(u.payer) AS DOUBLE) AS payer_rate
FROM players u LEFT JOIN races r ON u.race_id = r.race_id
GROUP BY u.race_id
