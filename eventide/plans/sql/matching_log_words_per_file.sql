-- Tokens per matching file and word.
WITH l AS (SELECT * FROM log_lines WHERE regexp_full_match(file_path, '/.*/logs_[0-9]+.json')),
t AS (SELECT file_path, unnest(CASE WHEN record <> '' AND rtrim(record, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(record, ' '), ' ') END) AS word FROM l)
SELECT file_path, word, count(*) AS count FROM t GROUP BY file_path, word
