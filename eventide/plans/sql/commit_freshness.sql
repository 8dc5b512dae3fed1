-- Per commit: rows and lag from event time to commit.
SELECT commit_id, max(committed_at) AS committed_at, count(*) AS rows,
       count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
       min(epoch_us(committed_at) // 1000 - epoch_us(event_time) // 1000) AS min_lag_ms,
       max(epoch_us(committed_at) // 1000 - epoch_us(event_time) // 1000) AS max_lag_ms,
       avg(epoch_us(committed_at) // 1000 - epoch_us(event_time) // 1000) AS avg_lag_ms
FROM append_rows GROUP BY commit_id
