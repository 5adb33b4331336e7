SELECT user_id, experiment_name,
       list_sort(list(DISTINCT v) FILTER (WHERE v IS NOT NULL)) AS variants,
       min(assigned_at) AS first_assigned_at, max(assigned_at) AS last_assigned_at, count(*) AS rows
FROM (SELECT *, lower(regexp_replace(variant, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS v FROM experiment_assignments WHERE user_id IS NOT NULL)
GROUP BY user_id, experiment_name
HAVING count(DISTINCT v) >= 2
