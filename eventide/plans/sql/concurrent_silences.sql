WITH dated AS (
  SELECT id, "timestamp" AS ts FROM sensor_readings WHERE "timestamp" IS NOT NULL AND "timestamp" <> 0),
gaps AS (
  SELECT ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next_ts FROM dated),
minutes AS (SELECT DISTINCT ts // 60000 * 60000 AS t FROM dated),
steps AS (
  SELECT ts + 100 AS t, 1 AS step FROM gaps WHERE next_ts - ts > 100
  UNION ALL SELECT next_ts, -1 FROM gaps WHERE next_ts - ts > 100
  UNION ALL SELECT t, 0 FROM minutes),
moments AS (SELECT t, sum(step) AS step FROM steps GROUP BY t),
counts AS (SELECT t, CAST(sum(step) OVER (ORDER BY t) AS BIGINT) AS silent FROM moments)
SELECT make_timestamp(m.t * 1000) AS window_start, max(silent) AS peak_silent,
       arg_max(c.t, (silent, -c.t)) AS peak_at
FROM minutes m JOIN counts c ON c.t // 60000 * 60000 = m.t
GROUP BY m.t
