-- Least-squares line of measure over seconds since 2026-03-02 08:00 UTC, per sensor.
WITH p AS (
  SELECT id, ("timestamp" - 1772438400000) / 1000.0 AS x, measure AS y
  FROM sensor_readings
  WHERE "timestamp" IS NOT NULL AND "timestamp" <> 0 AND measure IS NOT NULL AND NOT isnan(measure))
SELECT id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope
FROM p GROUP BY id
