-- Tokens per five-second window of file arrival time and word.
WITH l AS (SELECT * FROM log_lines WHERE regexp_full_match(file_path, '/.*/logs_[0-9]+.json')),
t AS (SELECT epoch_us(file_time) // 5000000 * 5000 AS ws, unnest(CASE WHEN record <> '' AND rtrim(record, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(record, ' '), ' ') END) AS word FROM l)
SELECT timezone('UTC', epoch_ms(ws)) AS window_start, timezone('UTC', epoch_ms(ws + 5000)) AS window_end,
       word, count(*) AS count FROM t GROUP BY ws, word
