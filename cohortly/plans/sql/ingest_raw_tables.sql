SELECT 'app_users' AS table_name, count(*) AS row_count FROM app_users
UNION ALL SELECT 'event_log', count(*) FROM event_log
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'experiment_assignments', count(*) FROM experiment_assignments
