-- Per UTC minute: readings, distinct sensors and gap-rule markers falling in it.
WITH t AS (
  SELECT id, "timestamp" AS ts,
         lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS next_ts
  FROM sensor_readings WHERE "timestamp" IS NOT NULL),
r AS (SELECT ts - ((ts % 60000) + 60000) % 60000 AS m, count(*) AS readings,
             count(DISTINCT id) AS sensors FROM t GROUP BY 1),
k AS (SELECT (ts + 100) - (((ts + 100) % 60000) + 60000) % 60000 AS m, count(*) AS markers
      FROM t WHERE next_ts IS NULL OR next_ts - ts > 100 GROUP BY 1)
SELECT timezone('UTC', epoch_ms(coalesce(r.m, k.m))) AS window_start,
       coalesce(readings, 0) AS readings, coalesce(sensors, 0) AS sensors,
       coalesce(markers, 0) AS markers
FROM r FULL JOIN k ON r.m = k.m
