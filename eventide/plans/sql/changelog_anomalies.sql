-- Repeated changes and changes contradicting their key's state.
WITH d AS (SELECT change_seq, any_value(op) AS op, any_value(id) AS id, any_value(json) AS json,
                  count(*) AS copies FROM change_rows GROUP BY change_seq),
p AS (SELECT *, lag(op) OVER (PARTITION BY id ORDER BY change_seq) AS prev_op,
             lag(json) OVER (PARTITION BY id ORDER BY change_seq) AS prev_json FROM d),
h AS (SELECT *, coalesce(prev_op IN ('+I', '+U'), false) AS held FROM p)
SELECT change_seq, id, op, 'repeat' AS issue FROM h WHERE copies > 1
UNION ALL SELECT change_seq, id, op, 'insert_existing' FROM h WHERE op = '+I' AND held
UNION ALL SELECT change_seq, id, op, 'retract_missing' FROM h WHERE op IN ('-U', '-D') AND NOT held
UNION ALL SELECT change_seq, id, op, 'retract_mismatch' FROM h
  WHERE op IN ('-U', '-D') AND held AND json IS DISTINCT FROM prev_json
UNION ALL SELECT change_seq, id, op, 'update_without_before' FROM h
  WHERE op = '+U' AND prev_op IS DISTINCT FROM '-U'
