-- Per sensor: readings, gap-rule silences, longest and total closed silence.
WITH t AS (
  SELECT id, "timestamp" AS ts,
         lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS next_ts
  FROM sensor_readings WHERE "timestamp" IS NOT NULL)
SELECT id, count(*) AS readings,
       count(*) FILTER (WHERE next_ts IS NULL OR next_ts - ts > 100) AS silences,
       max(next_ts - ts) FILTER (WHERE next_ts - ts > 100) AS longest_gap_ms,
       CAST(sum(next_ts - ts) FILTER (WHERE next_ts - ts > 100) AS BIGINT) AS total_gap_ms
FROM t GROUP BY id
