WITH d AS (SELECT DISTINCT * FROM change_rows),
r AS (SELECT *, max(change_seq) OVER (PARTITION BY id ORDER BY commit_id) AS newest FROM d),
s AS (SELECT *, lead(commit_id) OVER (PARTITION BY id ORDER BY commit_id) AS until
      FROM r WHERE change_seq = newest),
n AS (SELECT * FROM s WHERE until IS NULL OR until > 359),
f AS (SELECT id, min(change_seq) AS first_set FROM n WHERE op IN ('+I', '+U') GROUP BY id)
SELECT change_seq, commit_id, committed_at, op, n.id, json
FROM n JOIN f ON n.id = f.id WHERE change_seq >= first_set
