-- Every reading with the watermark (100 ms delay) it met on arrival.
WITH w AS (
  SELECT seq, id, "timestamp",
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 101 AS watermark
  FROM sensor_readings)
SELECT seq, id, "timestamp", watermark,
       CASE WHEN "timestamp" IS NULL THEN NULL WHEN watermark IS NULL THEN false
            ELSE "timestamp" <= watermark END AS is_late
FROM w
