WITH clean_transactions AS (
SELECT transaction_id, user_id, transaction_timestamp,
       CAST(amount AS DECIMAL(10, 2)) AS amount, lower(regexp_replace(status, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS status
FROM payments
WHERE transaction_id IS NOT NULL
)
SELECT CAST(date_trunc('week', CAST(transaction_timestamp AS DATE)) AS DATE) AS week_start, status,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount_total,
       count(*) FILTER (WHERE amount < 0) AS negative_amounts, count(DISTINCT user_id) AS users
FROM clean_transactions GROUP BY 1, 2
