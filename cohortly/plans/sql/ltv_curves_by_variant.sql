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
),
clean_assignments AS (
SELECT user_id, experiment_name, lower(regexp_replace(variant, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS variant, assigned_at
FROM experiment_assignments
WHERE user_id IS NOT NULL AND variant IN ('control', 'treatment')
),
cohorts AS (
SELECT user_id, CAST(date_trunc('week', min(signup_date)) AS DATE) AS cohort_week
FROM clean_users GROUP BY user_id HAVING min(signup_date) IS NOT NULL
),
members AS (
SELECT DISTINCT a.user_id, a.variant, c.cohort_week
FROM clean_assignments a JOIN cohorts c ON a.user_id = c.user_id
WHERE a.experiment_name = 'checkout_flow_b'
),
arm_sizes AS (
SELECT variant, count(*) AS arm_users FROM members GROUP BY variant
),
weekly AS (
SELECT m.variant,
       CAST((CAST(date_trunc('week', CAST(t.transaction_timestamp AS DATE)) AS DATE) - m.cohort_week) // 7 AS INTEGER) AS weeks_since_signup,
       count(DISTINCT t.user_id) AS buyers, count(*) AS purchases,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(38, 2)) AS revenue
FROM clean_transactions t JOIN members m ON t.user_id = m.user_id
WHERE t.status = 'completed' AND t.transaction_timestamp IS NOT NULL
GROUP BY 1, 2
),
grid AS (
SELECT variant, CAST(unnest(range(min(weeks_since_signup), max(weeks_since_signup) + 1)) AS INTEGER) AS weeks_since_signup
FROM weekly GROUP BY variant
),
curve AS (
SELECT g.variant, g.weeks_since_signup, s.arm_users,
       coalesce(w.buyers, 0) AS buyers, coalesce(w.purchases, 0) AS purchases,
       CAST(coalesce(w.revenue, 0) AS DECIMAL(38, 2)) AS revenue
FROM grid g
JOIN arm_sizes s ON g.variant = s.variant
LEFT JOIN weekly w ON g.variant = w.variant AND g.weeks_since_signup = w.weeks_since_signup
)
SELECT variant, weeks_since_signup, arm_users, buyers, purchases, revenue,
       CAST(sum(revenue) OVER (PARTITION BY variant ORDER BY weeks_since_signup) AS DECIMAL(38, 2)) AS cumulative_revenue,
       round(CAST(sum(revenue) OVER (PARTITION BY variant ORDER BY weeks_since_signup) AS DOUBLE) / arm_users * 100) / 100
           AS cumulative_revenue_per_user
FROM curve
