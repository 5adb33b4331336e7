WITH clean_transactions AS (
SELECT transaction_id, user_id, transaction_timestamp,
       CAST(amount AS DECIMAL(10, 2)) AS amount, lower(regexp_replace(status, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS status
FROM payments
WHERE transaction_id IS NOT NULL
)
SELECT status, count(*) AS n_records FROM clean_transactions
WHERE status IS NOT NULL AND status NOT IN ('completed', 'refunded', 'failed')
GROUP BY status
