-- Zero-amount rows, known-amount rows and their ratio per item code.
SELECT item_code,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_amount,
       CAST(count(amount) AS BIGINT) AS known_amount,
       CASE WHEN count(amount) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE amount = 0) AS DOUBLE) / count(amount) END AS share_zero_amount
FROM purchases GROUP BY item_code
