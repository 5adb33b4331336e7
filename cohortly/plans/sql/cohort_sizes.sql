WITH clean_users AS (
SELECT user_id, signup_date, upper(country) AS country, lower(plan_type) AS plan_type,
       lower(regexp_replace(email, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS email
FROM app_users
WHERE user_id IS NOT NULL
),
signup_cohorts AS (
SELECT user_id, CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week
FROM clean_users
),
cohort_sizes AS (
SELECT cohort_week, count(DISTINCT user_id) AS cohort_size
FROM signup_cohorts
GROUP BY cohort_week
)
SELECT * FROM cohort_sizes
