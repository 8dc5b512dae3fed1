-- Whole seconds from each row's event time to 2026-03-02 10:00:00 UTC, toward zero.
SELECT commit_id, event_time,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2026-03-02 10:00:00+00') - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS time_diff
FROM append_rows
