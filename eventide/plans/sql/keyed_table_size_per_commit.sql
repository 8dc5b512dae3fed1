-- Keys holding a row after each commit.
WITH d AS (SELECT DISTINCT change_seq, commit_id, op, id FROM change_rows),
c AS (SELECT id, commit_id, arg_max(op, change_seq) IN ('+I', '+U') AS held FROM d GROUP BY id, commit_id),
s AS (SELECT commit_id, CAST(held AS INTEGER)
             - CAST(coalesce(lag(held) OVER (PARTITION BY id ORDER BY commit_id), false) AS INTEGER) AS delta
      FROM c),
k AS (SELECT DISTINCT commit_id FROM change_rows)
SELECT k.commit_id, CAST(sum(coalesce(t.delta, 0)) OVER (ORDER BY k.commit_id) AS BIGINT) AS rows_held
FROM k LEFT JOIN (SELECT commit_id, sum(delta) AS delta FROM s GROUP BY commit_id) t USING (commit_id)
