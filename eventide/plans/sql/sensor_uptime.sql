-- Per sensor: length of the union of [t, t + 100) over its timestamps, over its span.
WITH t AS (
  SELECT id, "timestamp" AS ts,
         lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS next_ts
  FROM sensor_readings WHERE "timestamp" IS NOT NULL)
SELECT id, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(least(coalesce(next_ts - ts, 100), 100)) AS BIGINT) AS active_ms,
       sum(least(coalesce(next_ts - ts, 100), 100)) / (max(ts) + 100 - min(ts))::DOUBLE AS uptime
FROM t GROUP BY id
