-- Per commit: rows, distinct changes, repeats, keys and change kinds.
WITH d AS (SELECT change_seq, any_value(commit_id) AS commit_id, any_value(committed_at) AS committed_at,
                  any_value(op) AS op, any_value(id) AS id, count(*) AS copies
           FROM change_rows GROUP BY change_seq)
SELECT commit_id, max(committed_at) AS committed_at, CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS changes, CAST(sum(copies) - count(*) AS BIGINT) AS repeats,
       count(DISTINCT id) AS keys, count(*) FILTER (WHERE op = '+I') AS inserts,
       count(*) FILTER (WHERE op = '-U') AS before_images, count(*) FILTER (WHERE op = '+U') AS updates,
       count(*) FILTER (WHERE op = '-D') AS deletes
FROM d GROUP BY commit_id
