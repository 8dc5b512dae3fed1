-- One row per reading and issue.
WITH f AS (
  SELECT *, min(seq) OVER (PARTITION BY id, "timestamp", measure) AS first_seq
  FROM sensor_readings),
i AS (
  SELECT seq, id, 'null_timestamp' AS issue FROM f WHERE "timestamp" IS NULL
  UNION ALL SELECT seq, id, 'zero_timestamp' FROM f WHERE "timestamp" = 0
  UNION ALL SELECT seq, id, 'null_measure' FROM f WHERE measure IS NULL
  UNION ALL SELECT seq, id, 'nan_measure' FROM f WHERE isnan(measure)
  UNION ALL SELECT seq, id, 'marker_value' FROM f WHERE measure = -1.0
  UNION ALL SELECT seq, id, 'redelivered' FROM f WHERE seq > first_seq)
SELECT * FROM i
