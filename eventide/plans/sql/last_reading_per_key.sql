-- Per sensor: its last-arrived timed reading and the deadline it set.
SELECT id, seq, "timestamp", measure, "timestamp" + 100 AS deadline FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM sensor_readings WHERE "timestamp" IS NOT NULL) WHERE rn = 1
