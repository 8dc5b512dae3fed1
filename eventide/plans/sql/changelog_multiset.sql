-- Changes read as a keyless table: net copies per (id, json).
WITH d AS (SELECT DISTINCT change_seq, op, id, json FROM change_rows)
SELECT id, json, CAST(sum(CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END) AS BIGINT) AS copies
FROM d GROUP BY id, json HAVING sum(CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END) > 0
