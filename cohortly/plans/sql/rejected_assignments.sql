SELECT *, CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'bad_variant' END AS reason
FROM experiment_assignments
WHERE user_id IS NULL OR variant IS NULL OR variant NOT IN ('control', 'treatment')
