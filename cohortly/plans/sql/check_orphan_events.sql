WITH clean_events AS (
SELECT event_id, user_id, lower(regexp_replace(event_name, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS event_name, event_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, event_name, event_timestamp ORDER BY event_id ASC NULLS LAST) AS rn
    FROM event_log
    WHERE user_id IS NOT NULL AND event_name IS NOT NULL
)
WHERE rn = 1
),
clean_users AS (
SELECT user_id, signup_date, upper(country) AS country, lower(plan_type) AS plan_type,
       lower(regexp_replace(email, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS email
FROM app_users
WHERE user_id IS NOT NULL
)
SELECT * FROM clean_events e
WHERE NOT EXISTS (SELECT 1 FROM clean_users u WHERE u.user_id = e.user_id)
