-- One row per gap longer than 100 ms after a reading, or open after the last one.
WITH t AS (
  SELECT id, "timestamp" AS ts,
         lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS next_ts
  FROM sensor_readings WHERE "timestamp" IS NOT NULL)
SELECT id, ts AS start_ts, next_ts AS end_ts, next_ts - ts AS silence_ms, ts + 100 AS marker_ts
FROM t WHERE next_ts IS NULL OR next_ts - ts > 100
