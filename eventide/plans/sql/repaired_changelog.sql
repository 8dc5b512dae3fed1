WITH d AS (SELECT DISTINCT change_seq, op, id, json FROM change_rows WHERE op <> '-U'),
s AS (SELECT *, op <> '-D' AS sets, lag(json) OVER w AS old,
             coalesce(lag(op) OVER w <> '-D', false) AS held
      FROM d WINDOW w AS (PARTITION BY id ORDER BY change_seq))
SELECT change_seq, '+I' AS op, id, json FROM s WHERE sets AND NOT held
UNION ALL SELECT change_seq, '-U', id, old FROM s WHERE sets AND held AND json IS DISTINCT FROM old
UNION ALL SELECT change_seq, '+U', id, json FROM s WHERE sets AND held AND json IS DISTINCT FROM old
UNION ALL SELECT change_seq, '-D', id, old FROM s WHERE NOT sets AND held
