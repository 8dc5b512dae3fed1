-- Every reading plus a marker for each reading whose next reading of the same id
-- (event-time order, ties by seq) is more than 100 ms later, or that has none.
WITH t AS (
  SELECT seq, id, "timestamp" AS ts,
         lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS next_ts
  FROM sensor_readings WHERE "timestamp" IS NOT NULL)
SELECT seq, id, "timestamp", measure, false AS is_timeout FROM sensor_readings
UNION ALL
SELECT seq, id, ts + 100, -1.0::DOUBLE, true FROM t WHERE next_ts IS NULL OR next_ts - ts > 100
