-- Every reading plus the markers of a per-sensor deadline detector whose watermark,
-- raised after every reading, trails the largest event time by 0 ms.
WITH w AS (
  SELECT seq, id, "timestamp" AS ts,
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM sensor_readings WHERE "timestamp" IS NOT NULL),
n AS (
  SELECT *, lead(wm) OVER (PARTITION BY id ORDER BY seq) AS next_wm,
         lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq
  FROM w)
SELECT seq, id, "timestamp", measure, false AS is_timeout FROM sensor_readings
UNION ALL
SELECT seq, id, ts + 100, -1.0::DOUBLE, true FROM n
WHERE next_seq IS NULL OR (next_wm >= ts + 100 AND (wm IS NULL OR next_wm > wm))
