-- Tokens per distinct word over lines of files whose path matches the log pattern.
WITH l AS (SELECT * FROM log_lines WHERE regexp_full_match(file_path, '/.*/logs_[0-9]+.json')),
t AS (SELECT unnest(CASE WHEN record <> '' AND rtrim(record, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(record, ' '), ' ') END) AS word FROM l)
SELECT word, count(*) AS count FROM t GROUP BY word
