-- The hundred most frequent words.
WITH l AS (SELECT * FROM log_lines WHERE regexp_full_match(file_path, '/.*/logs_[0-9]+.json')),
t AS (SELECT unnest(CASE WHEN record <> '' AND rtrim(record, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(record, ' '), ' ') END) AS word FROM l),
c AS (SELECT word, count(*) AS count FROM t GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 100
