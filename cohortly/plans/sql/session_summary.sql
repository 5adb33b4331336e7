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
SELECT user_id, session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS events,
       CAST(count(DISTINCT CASE WHEN event_name IN ('page_view', 'signup', 'add_to_cart', 'checkout_start', 'checkout_complete') THEN event_name END) AS INTEGER) AS distinct_steps,
       CAST(max(CASE WHEN event_name = 'checkout_complete' THEN 1 ELSE 0 END) AS INTEGER) AS completed
FROM sessionize_events GROUP BY user_id, session_id
