-- Every reading once, unchanged.
SELECT seq, id, "timestamp", measure FROM sensor_readings
