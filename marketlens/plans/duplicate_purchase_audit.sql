-- Per day of receipt: rows, distinct rows, extra copies and rows occurring more than once.
WITH c AS (
  SELECT id, date, item_code, amount, received_at, count(*) AS copies
  FROM purchases GROUP BY ALL
)
SELECT CAST(received_at AS DATE) AS received_day,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies,
       CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS repeated_groups
FROM c GROUP BY 1
