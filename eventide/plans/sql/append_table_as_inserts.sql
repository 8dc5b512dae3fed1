-- Every row of the append table as an insert.
SELECT commit_id, '+I' AS op, random_text, event_time FROM append_rows
