-- Players, paying players and the mean payer flag over known flags.
SELECT CAST(count(*) AS BIGINT) AS total_users,
       CAST(sum(payer) AS BIGINT) AS count_payer,
       CAST(avg(payer) AS DOUBLE) AS share_payer_users
FROM players
