WITH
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
step_firsts AS (
SELECT user_id, session_id, event_name, min(event_timestamp) AS first_at,
       CASE event_name WHEN 'page_view' THEN 1 WHEN 'signup' THEN 2 WHEN 'add_to_cart' THEN 3
                       WHEN 'checkout_start' THEN 4 WHEN 'checkout_complete' THEN 5 END AS step_order
FROM sessionize_events
WHERE event_name IN ('page_view', 'signup', 'add_to_cart', 'checkout_start', 'checkout_complete')
GROUP BY user_id, session_id, event_name
),
session_paths AS (
SELECT s.user_id, s.session_id,
       coalesce(string_agg(f.event_name, ' > ' ORDER BY f.first_at ASC NULLS LAST, f.step_order), '') AS path,
       count(f.event_name) AS steps_in_path
FROM (SELECT DISTINCT user_id, session_id FROM sessionize_events) s
LEFT JOIN step_firsts f ON f.user_id = s.user_id AND f.session_id = s.session_id
GROUP BY s.user_id, s.session_id
)
SELECT path, CAST(steps_in_path AS INTEGER) AS steps_in_path, count(*) AS sessions,
       round(100.0::DOUBLE * count(*) / sum(count(*)) OVER () * 100) / 100 AS pct_of_sessions,
       row_number() OVER (ORDER BY count(*) DESC, path) AS path_rank
FROM session_paths
GROUP BY path, steps_in_path
