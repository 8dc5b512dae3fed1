-- The rows of the append table.
SELECT random_text, event_time FROM append_rows
