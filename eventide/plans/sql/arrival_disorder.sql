-- Per sensor: readings arriving behind a newer reading of the same sensor.
WITH t AS (
  SELECT id, "timestamp" AS ts,
         max("timestamp") OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM sensor_readings WHERE "timestamp" IS NOT NULL)
SELECT id, count(*) AS readings, count(*) FILTER (WHERE ts < newest) AS out_of_order,
       coalesce(max(newest - ts) FILTER (WHERE ts < newest), 0) AS max_lateness_ms
FROM t GROUP BY id
