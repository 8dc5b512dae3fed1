-- Readings where the gap rule and the replay rule (100 ms delay) disagree.
WITH w AS (
  SELECT seq, id, "timestamp" AS ts,
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 101 AS wm
  FROM sensor_readings WHERE "timestamp" IS NOT NULL),
n AS (SELECT *, lead(wm) OVER (PARTITION BY id ORDER BY seq) AS next_wm,
             lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq,
             lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS next_ts FROM w),
f AS (SELECT seq, id, ts AS "timestamp", (next_ts IS NULL OR next_ts - ts > 100) AS gap_marked,
             (next_seq IS NULL OR coalesce(next_wm >= ts + 100 AND (wm IS NULL OR next_wm > wm), false)) AS replay_marked
      FROM n)
SELECT * FROM f WHERE gap_marked <> replay_marked
