WITH d AS (SELECT DISTINCT * FROM change_rows),
r AS (SELECT *, max(change_seq) OVER (PARTITION BY id ORDER BY commit_id) AS newest FROM d),
s AS (SELECT id, commit_id, json, op IN ('+I', '+U') AS held FROM r WHERE change_seq = newest),
b AS (SELECT *, coalesce(lag(held) OVER w, false) AS was_held, lag(json) OVER w AS old
      FROM s WINDOW w AS (PARTITION BY id ORDER BY commit_id)),
t AS (SELECT *, lead(commit_id) OVER (PARTITION BY id ORDER BY commit_id) AS valid_to
      FROM b WHERE held <> was_held OR (held AND json IS DISTINCT FROM old))
SELECT id, json, commit_id AS valid_from, valid_to FROM t WHERE held
