-- Late readings, replay-rule markers and missed gap-rule markers per watermark delay.
WITH w AS (
  SELECT seq, id, "timestamp" AS ts,
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM sensor_readings WHERE "timestamp" IS NOT NULL),
n AS (SELECT *, lead(mb) OVER (PARTITION BY id ORDER BY seq) AS next_mb,
             lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq FROM w),
g AS (SELECT seq, (lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) IS NULL
                   OR lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) - "timestamp" > 100) AS gap
      FROM sensor_readings WHERE "timestamp" IS NOT NULL),
d AS (SELECT unnest([0, 100, 1000, 10000, 60000, 600000]::BIGINT[]) AS delay_ms),
x AS (SELECT d.delay_ms, n.ts, g.gap, n.mb - d.delay_ms - 1 AS wm, n.next_mb - d.delay_ms - 1 AS nwm, n.next_seq
      FROM n JOIN g USING (seq) CROSS JOIN d),
y AS (SELECT delay_ms, coalesce(ts <= wm, false) AS late,
             (next_seq IS NULL OR coalesce(nwm >= ts + 100 AND (wm IS NULL OR nwm > wm), false)) AS marked, gap
      FROM x)
SELECT delay_ms, count(*) FILTER (WHERE late) AS late_rows, count(*) FILTER (WHERE marked) AS replay_markers,
       count(*) FILTER (WHERE gap AND NOT marked) AS missed_markers
FROM y GROUP BY delay_ms
