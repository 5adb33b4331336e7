SELECT * FROM event_log WHERE event_id IS NULL OR user_id IS NULL
