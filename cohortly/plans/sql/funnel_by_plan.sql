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
)
SELECT p.plan_type, s.funnel_step, s.step_order,
       CAST(count(DISTINCT CASE WHEN f.has_step THEN f.session_id END) AS BIGINT) AS sessions_reached
FROM (SELECT DISTINCT user_id, plan_type FROM clean_users) p
CROSS JOIN (VALUES ('page_view', 1), ('signup', 2), ('add_to_cart', 3), ('checkout_start', 4), ('checkout_complete', 5)) AS s(funnel_step, step_order)
LEFT JOIN (
    SELECT e.user_id, e.session_id, e.event_name, TRUE AS has_step FROM sessionize_events e
) f ON f.user_id = p.user_id AND f.event_name = s.funnel_step
GROUP BY 1, 2, 3
