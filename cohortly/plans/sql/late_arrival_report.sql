SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS null_event_time,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_timestamp) > 3600000000) AS late_rows,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(event_timestamp)) / 1000000) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE event_timestamp > received_at) AS future_rows
FROM event_log GROUP BY 1
