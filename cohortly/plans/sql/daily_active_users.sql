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
ev AS (
SELECT user_id, CAST(event_timestamp AS DATE) AS activity_date FROM clean_events WHERE event_timestamp IS NOT NULL
)
SELECT d.activity_date,
       CAST(coalesce((SELECT count(DISTINCT user_id) FROM ev WHERE ev.activity_date = d.activity_date), 0) AS BIGINT) AS dau,
       CAST(coalesce((SELECT count(DISTINCT user_id) FROM ev WHERE ev.activity_date BETWEEN d.activity_date - 6 AND d.activity_date), 0) AS BIGINT) AS wau,
       CAST((SELECT count(*) FROM ev WHERE ev.activity_date = d.activity_date) AS BIGINT) AS events
FROM (SELECT CAST(unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM ev) d
