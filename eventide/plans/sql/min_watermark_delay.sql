-- Smallest watermark delay keeping late readings at or below 0.1% of readings.
WITH l AS (
  SELECT max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - "timestamp" AS lateness
  FROM sensor_readings WHERE "timestamp" IS NOT NULL),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE lateness >= 1) AS late,
               CAST(floor(0.001 * count(*)) AS BIGINT) AS allowed FROM l),
v AS (SELECT lateness, count(*) AS c FROM l WHERE lateness >= 1 GROUP BY 1),
r AS (SELECT lateness, CAST(sum(c) OVER (ORDER BY lateness DESC) - c AS BIGINT) AS above FROM v),
best AS (SELECT lateness, above FROM r, tot WHERE above <= allowed ORDER BY lateness LIMIT 1)
SELECT CASE WHEN late <= allowed THEN 0 ELSE (SELECT lateness FROM best) END AS delay_ms,
       CASE WHEN late <= allowed THEN late ELSE (SELECT above FROM best) END AS late_rows,
       n AS readings
FROM tot
