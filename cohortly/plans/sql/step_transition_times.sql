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
firsts AS (
SELECT session_id, event_name, min(event_timestamp) AS t FROM sessionize_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT p.from_step, p.to_step, p.step_order,
       count(d.delay) AS sessions, avg(d.delay) AS mean_seconds, max(d.delay) AS max_seconds
FROM (VALUES ('page_view', 'signup', 1), ('signup', 'add_to_cart', 2), ('add_to_cart', 'checkout_start', 3), ('checkout_start', 'checkout_complete', 4)) AS p(from_step, to_step, step_order)
LEFT JOIN (
    SELECT a.session_id, a.event_name AS from_step,
           (epoch_us(b.t) - epoch_us(a.t)) / 1000000.0 AS delay, b.event_name AS to_step
    FROM firsts a JOIN firsts b ON a.session_id = b.session_id
) d ON d.from_step = p.from_step AND d.to_step = p.to_step AND d.delay >= 0
GROUP BY 1, 2, 3
