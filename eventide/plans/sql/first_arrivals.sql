-- Each distinct reading (id, timestamp, measure) at its first arrival.
SELECT seq, id, "timestamp", measure FROM (
  SELECT *, row_number() OVER (PARTITION BY id, "timestamp", measure ORDER BY seq) AS rn
  FROM sensor_readings) WHERE rn = 1
