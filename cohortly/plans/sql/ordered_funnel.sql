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
),
tev AS (
SELECT session_id, event_name, event_timestamp FROM sessionize_events WHERE event_timestamp IS NOT NULL
),
ordered_reach AS (
SELECT r1.session_id, r1.t1, r2.t2, r3.t3, r4.t4, r5.t5
FROM (SELECT session_id, min(event_timestamp) AS t1 FROM tev WHERE event_name = 'page_view' GROUP BY 1) r1
LEFT JOIN LATERAL (SELECT min(event_timestamp) AS t2 FROM tev e WHERE e.session_id = r1.session_id AND e.event_name = 'signup' AND e.event_timestamp >= r1.t1) r2 ON TRUE
LEFT JOIN LATERAL (SELECT min(event_timestamp) AS t3 FROM tev e WHERE e.session_id = r1.session_id AND e.event_name = 'add_to_cart' AND e.event_timestamp >= r2.t2) r3 ON TRUE
LEFT JOIN LATERAL (SELECT min(event_timestamp) AS t4 FROM tev e WHERE e.session_id = r1.session_id AND e.event_name = 'checkout_start' AND e.event_timestamp >= r3.t3) r4 ON TRUE
LEFT JOIN LATERAL (SELECT min(event_timestamp) AS t5 FROM tev e WHERE e.session_id = r1.session_id AND e.event_name = 'checkout_complete' AND e.event_timestamp >= r4.t4) r5 ON TRUE
)
SELECT funnel_step, step_order, sessions_reached,
       round(100.0::DOUBLE * sessions_reached / nullif(max(CASE WHEN step_order = 1 THEN sessions_reached END) OVER (), 0) * 10) / 10 AS pct_of_first
FROM (
    SELECT 'page_view' AS funnel_step, 1 AS step_order, count(t1) AS sessions_reached FROM ordered_reach
    UNION ALL SELECT 'signup', 2, count(t2) FROM ordered_reach
    UNION ALL SELECT 'add_to_cart', 3, count(t3) FROM ordered_reach
    UNION ALL SELECT 'checkout_start', 4, count(t4) FROM ordered_reach
    UNION ALL SELECT 'checkout_complete', 5, count(t5) FROM ordered_reach
)
