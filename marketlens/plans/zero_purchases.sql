-- Zero-amount rows and their share of rows with a known amount, exact to 5 places.
WITH a AS (
  SELECT count(*) FILTER (WHERE amount = 0) AS z, count(amount) AS known FROM purchases
)
SELECT CAST(z AS BIGINT) AS zero_amount,
       CASE WHEN known = 0 THEN NULL
            ELSE CAST((200000 * CAST(z AS HUGEINT) + known) // (2 * known) AS DOUBLE) / 100000 END AS share_zero_amount
FROM a
