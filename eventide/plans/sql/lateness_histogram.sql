-- Readings per lateness bucket behind the running maximum event time.
WITH w AS (
  SELECT coalesce(max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - "timestamp", 0) AS l
  FROM sensor_readings WHERE "timestamp" IS NOT NULL),
b AS (SELECT CASE WHEN l <= 0 THEN 'on_time' WHEN l <= 100 THEN '1' WHEN l <= 1000 THEN '101'
                  WHEN l <= 10000 THEN '1001' WHEN l <= 60000 THEN '10001' ELSE '60001' END AS bucket
      FROM w),
names AS (SELECT unnest(['on_time', '1', '101', '1001', '10001', '60001']) AS bucket)
SELECT names.bucket, count(b.bucket) AS readings
FROM names LEFT JOIN b ON names.bucket = b.bucket GROUP BY names.bucket
