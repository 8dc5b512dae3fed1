-- Per file: path filter verdict, lines, empty lines, tokens, first seen.
SELECT file_path, regexp_full_match(file_path, '/.*/logs_[0-9]+.json') AS matched,
       count(*) AS lines, count(*) FILTER (WHERE record = '') AS empty_lines,
       CAST(sum(len(CASE WHEN record <> '' AND rtrim(record, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(record, ' '), ' ') END)) AS BIGINT) AS tokens,
       min(file_time) AS first_seen
FROM log_lines GROUP BY file_path
