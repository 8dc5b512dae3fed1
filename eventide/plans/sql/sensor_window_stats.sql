-- Per sensor and one-second event-time window: count and measure range.
SELECT id, timezone('UTC', epoch_ms("timestamp" - (("timestamp" % 1000) + 1000) % 1000)) AS window_start,
       count(*) AS readings,
       min(CASE WHEN isnan(measure) THEN NULL ELSE measure END) AS min_measure,
       max(CASE WHEN isnan(measure) THEN NULL ELSE measure END) AS max_measure,
       avg(CASE WHEN isnan(measure) THEN NULL ELSE measure END) AS avg_measure
FROM sensor_readings WHERE "timestamp" IS NOT NULL
GROUP BY id, "timestamp" - (("timestamp" % 1000) + 1000) % 1000
