-- The reading stream as changes of a table keyed by sensor id.
WITH t AS (
  SELECT seq, id, "timestamp", measure,
         lag("timestamp") OVER (PARTITION BY id ORDER BY seq) AS prev_ts,
         lag(measure) OVER (PARTITION BY id ORDER BY seq) AS prev_m,
         lag(seq) OVER (PARTITION BY id ORDER BY seq) AS prev_seq
  FROM sensor_readings WHERE "timestamp" IS NOT NULL)
SELECT seq, '+I' AS op, id, "timestamp", measure FROM t WHERE prev_seq IS NULL
UNION ALL SELECT seq, '-U', id, prev_ts, prev_m FROM t WHERE prev_seq IS NOT NULL
UNION ALL SELECT seq, '+U', id, "timestamp", measure FROM t WHERE prev_seq IS NOT NULL
