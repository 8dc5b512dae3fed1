-- The keyed table after all changes: the last change per id decides.
SELECT id, json FROM (
  SELECT id, op, json, row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) AS rn
  FROM change_rows) WHERE rn = 1 AND op IN ('+I', '+U')
