-- Each commit's net effect on the keyed table as kind-tagged rows.
WITH d AS (SELECT DISTINCT change_seq, commit_id, op, id, json FROM change_rows),
c AS (SELECT id, commit_id, op IN ('+I', '+U') AS held, json FROM (
        SELECT *, row_number() OVER (PARTITION BY id, commit_id ORDER BY change_seq DESC) AS rn FROM d)
      WHERE rn = 1),
s AS (SELECT *, coalesce(lag(held) OVER (PARTITION BY id ORDER BY commit_id), false) AS bheld,
             lag(json) OVER (PARTITION BY id ORDER BY commit_id) AS bjson FROM c)
SELECT commit_id, id, '+I' AS op, json FROM s WHERE held AND NOT bheld
UNION ALL SELECT commit_id, id, '-D', bjson FROM s WHERE bheld AND NOT held
UNION ALL SELECT commit_id, id, '-U', bjson FROM s WHERE bheld AND held AND json IS DISTINCT FROM bjson
UNION ALL SELECT commit_id, id, '+U', json FROM s WHERE bheld AND held AND json IS DISTINCT FROM bjson
