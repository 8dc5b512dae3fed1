-- Per key: change counts by kind, first and last commit, and survival.
WITH d AS (SELECT DISTINCT change_seq, commit_id, op, id FROM change_rows)
SELECT id, count(*) AS changes, count(*) FILTER (WHERE op = '+I') AS inserts,
       count(*) FILTER (WHERE op = '+U') AS updates, count(*) FILTER (WHERE op = '-D') AS deletes,
       min(commit_id) AS first_commit, max(commit_id) AS last_commit,
       arg_max(op, change_seq) IN ('+I', '+U') AS present
FROM d GROUP BY id
