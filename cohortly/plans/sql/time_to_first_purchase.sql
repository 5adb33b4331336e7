WITH clean_users AS (
SELECT user_id, signup_date, upper(country) AS country, lower(plan_type) AS plan_type,
       lower(regexp_replace(email, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS email
FROM app_users
WHERE user_id IS NOT NULL
),
clean_transactions AS (
SELECT transaction_id, user_id, transaction_timestamp,
       CAST(amount AS DECIMAL(10, 2)) AS amount, lower(regexp_replace(status, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS status
FROM payments
WHERE transaction_id IS NOT NULL
)
SELECT u.user_id, u.signup_date, f.first_purchase_at,
       CAST(CAST(f.first_purchase_at AS DATE) - u.signup_date AS INTEGER) AS days_to_first_purchase
FROM (SELECT user_id, min(signup_date) AS signup_date FROM clean_users GROUP BY user_id) u
LEFT JOIN (SELECT user_id, min(transaction_timestamp) AS first_purchase_at FROM clean_transactions
           WHERE status = 'completed' GROUP BY user_id) f ON u.user_id = f.user_id
