WITH clean_users AS (
SELECT user_id, signup_date, upper(country) AS country, lower(plan_type) AS plan_type,
       lower(regexp_replace(email, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS email
FROM app_users
WHERE user_id IS NOT NULL
),
clean_events AS (
SELECT event_id, user_id, lower(regexp_replace(event_name, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS event_name, event_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, event_name, event_timestamp ORDER BY event_id ASC NULLS LAST) AS rn
    FROM event_log
    WHERE user_id IS NOT NULL AND event_name IS NOT NULL
)
WHERE rn = 1
),
sessionize_events AS (
SELECT event_id, user_id, event_name, event_timestamp,
       user_id || '_s' || CAST(sum(is_start) OVER (
           PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS session_id
FROM (
    SELECT *,
        CASE
            WHEN pos = 1 THEN 1
            WHEN prev_ts IS NULL THEN 1
            WHEN event_timestamp IS NULL THEN 0
            WHEN (epoch(date_trunc('minute', event_timestamp)) - epoch(date_trunc('minute', prev_ts))) / 60 > 30 THEN 1
            ELSE 0
        END AS is_start
    FROM (
        SELECT *,
            lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY pos) AS prev_ts
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY user_id
                ORDER BY event_timestamp ASC NULLS LAST, event_id ASC NULLS LAST, event_name ASC NULLS LAST) AS pos
            FROM clean_events
        )
    )
)
),
session_summary AS (
SELECT user_id, session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS events,
       CAST(count(DISTINCT CASE WHEN event_name IN ('page_view', 'signup', 'add_to_cart', 'checkout_start', 'checkout_complete') THEN event_name END) AS INTEGER) AS distinct_steps,
       CAST(max(CASE WHEN event_name = 'checkout_complete' THEN 1 ELSE 0 END) AS INTEGER) AS completed
FROM sessionize_events GROUP BY user_id, session_id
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
)
SELECT u.user_id, u.signup_date, s.first_seen, s.last_seen,
       CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(s.completed_sessions, 0) AS BIGINT) AS completed_sessions,
       CAST(coalesce(p.amount, 0) AS DECIMAL(38, 2)) AS completed_amount,
       CASE WHEN v.n > 1 THEN 'both' ELSE v.variant END AS checkout_variant
FROM (SELECT user_id, min(signup_date) AS signup_date FROM clean_users GROUP BY user_id) u
LEFT JOIN (SELECT user_id, min(started_at) AS first_seen, max(ended_at) AS last_seen, count(*) AS sessions, sum(completed) AS completed_sessions
           FROM session_summary GROUP BY user_id) s ON s.user_id = u.user_id
LEFT JOIN (SELECT user_id, sum(amount) AS amount FROM clean_transactions WHERE status = 'completed' GROUP BY user_id) p ON p.user_id = u.user_id
LEFT JOIN (SELECT user_id, min(variant) AS variant, count(DISTINCT variant) AS n FROM clean_assignments
           WHERE experiment_name = 'checkout_flow_b' GROUP BY user_id) v ON v.user_id = u.user_id
