WITH clean_assignments AS (
SELECT user_id, experiment_name, lower(regexp_replace(variant, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS variant, assigned_at
FROM experiment_assignments
WHERE user_id IS NOT NULL AND variant IN ('control', 'treatment')
)
SELECT user_id, count(*) AS n_records FROM clean_assignments
GROUP BY user_id HAVING count(*) > 1
