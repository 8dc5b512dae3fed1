-- Readings that raise a zero-delay watermark.
WITH w AS (
  SELECT seq, "timestamp",
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM sensor_readings WHERE "timestamp" IS NOT NULL)
SELECT seq, "timestamp", "timestamp" - 1 AS watermark FROM w
WHERE before IS NULL OR "timestamp" > before
