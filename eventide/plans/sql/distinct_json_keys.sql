-- One row per distinct non-null payload.
SELECT DISTINCT json FROM json_rows WHERE json IS NOT NULL
