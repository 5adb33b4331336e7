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
SELECT cohort_week, weeks_since_signup, purchases, buyers, revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_week ORDER BY weeks_since_signup) AS DECIMAL(38, 2)) AS cumulative_revenue
FROM (
    SELECT c.cohort_week,
           CAST((CAST(date_trunc('week', CAST(t.transaction_timestamp AS DATE)) AS DATE) - c.cohort_week) // 7 AS INTEGER) AS weeks_since_signup,
           count(*) AS purchases, count(DISTINCT t.user_id) AS buyers,
           CAST(coalesce(sum(t.amount), 0) AS DECIMAL(38, 2)) AS revenue
    FROM clean_transactions t
    JOIN (SELECT user_id, CAST(date_trunc('week', min(signup_date)) AS DATE) AS cohort_week FROM clean_users GROUP BY user_id) c
      ON t.user_id = c.user_id
    WHERE t.status = 'completed' AND t.transaction_timestamp IS NOT NULL AND c.cohort_week IS NOT NULL
    GROUP BY 1, 2
)
