WITH clean_users AS (
SELECT user_id, signup_date, upper(country) AS country, lower(plan_type) AS plan_type,
       lower(regexp_replace(email, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS email
FROM app_users
WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS n_records FROM clean_users
GROUP BY user_id HAVING count(*) > 1
