-- Sessions of readings at most 100 ms apart, per sensor.
WITH t AS (
  SELECT id, seq, "timestamp" AS ts,
         CASE WHEN isnan(measure) THEN NULL ELSE measure END AS m,
         lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS prev_ts
  FROM sensor_readings WHERE "timestamp" IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 100 THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM t)
SELECT id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings,
       min(m) AS min_measure, max(m) AS max_measure, avg(m) AS avg_measure
FROM s GROUP BY id, sid
