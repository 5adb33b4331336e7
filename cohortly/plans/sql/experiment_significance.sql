WITH clean_assignments AS (
SELECT user_id, experiment_name, lower(regexp_replace(variant, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS variant, assigned_at
FROM experiment_assignments
WHERE user_id IS NOT NULL AND variant IN ('control', 'treatment')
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
user_completions AS (
SELECT user_id, count(*) AS total_sessions, CAST(sum(done) AS BIGINT) AS completed_sessions
FROM (
    SELECT user_id, session_id, max(CASE WHEN event_name = 'checkout_complete' THEN 1 ELSE 0 END) AS done
    FROM sessionize_events
    GROUP BY user_id, session_id
)
GROUP BY user_id
),
experiment_results_by_experiment AS (
SELECT a.experiment_name, a.variant, count(DISTINCT a.user_id) AS users,
       CAST(sum(u.total_sessions) AS BIGINT) AS total_sessions,
       CAST(sum(u.completed_sessions) AS BIGINT) AS completed_sessions,
       round(100.0::DOUBLE * sum(u.completed_sessions) / nullif(sum(u.total_sessions), 0) * 100) / 100 AS session_completion_rate_pct
FROM clean_assignments a
JOIN user_completions u ON a.user_id = u.user_id
GROUP BY a.experiment_name, a.variant
),
arms AS (
SELECT experiment_name,
       max(CASE WHEN variant = 'control' THEN total_sessions END)::DOUBLE AS n_c,
       max(CASE WHEN variant = 'control' THEN completed_sessions END)::DOUBLE AS x_c,
       max(CASE WHEN variant = 'treatment' THEN total_sessions END)::DOUBLE AS n_t,
       max(CASE WHEN variant = 'treatment' THEN completed_sessions END)::DOUBLE AS x_t
FROM experiment_results_by_experiment
GROUP BY experiment_name
HAVING count(CASE WHEN variant = 'control' THEN 1 END) > 0
   AND count(CASE WHEN variant = 'treatment' THEN 1 END) > 0
),
rates AS (
SELECT experiment_name, x_c / nullif(n_c, 0) AS p_c, x_t / nullif(n_t, 0) AS p_t,
       (x_c + x_t) / nullif(n_c + n_t, 0) AS p, n_c, n_t
FROM arms
),
tests AS (
SELECT experiment_name, p_c AS control_rate, p_t AS treatment_rate, p_t - p_c AS diff,
       CASE WHEN sqrt(p * (1 - p) * (1 / nullif(n_c, 0) + 1 / nullif(n_t, 0))) > 0
            THEN (p_t - p_c) / sqrt(p * (1 - p) * (1 / nullif(n_c, 0) + 1 / nullif(n_t, 0))) END AS z
FROM rates
)
-- Two-sided normal tail 2 (1 - Phi(|z|)), by Hart's rational fit (West 2005).
SELECT experiment_name, control_rate, treatment_rate, diff, z,
       CASE WHEN abs(z) IS NULL THEN NULL
            WHEN abs(z) > 37 THEN 0.0
            WHEN abs(z) < 7.07106781186547 THEN 2 * exp(-abs(z) * abs(z) / 2)
                * ((((((0.0352624965998911 * abs(z) + 0.700383064443688) * abs(z) + 6.37396220353165) * abs(z) + 33.912866078383) * abs(z)
                    + 112.079291497871) * abs(z) + 221.213596169931) * abs(z) + 220.206867912376)
                / (((((((0.0883883476483184 * abs(z) + 1.75566716318264) * abs(z) + 16.064177579207) * abs(z) + 86.7807322029461) * abs(z)
                    + 296.564248779674) * abs(z) + 637.333633378831) * abs(z) + 793.826512519948) * abs(z) + 440.413735824752)
            ELSE 2 * exp(-abs(z) * abs(z) / 2)
                / (abs(z) + 1 / (abs(z) + 2 / (abs(z) + 3 / (abs(z) + 4 / (abs(z) + 0.65))))) / 2.506628274631
       END AS p_value
FROM tests
