-- Every token of matching files in line order with its word's count so far.
WITH l AS (SELECT * FROM log_lines WHERE regexp_full_match(file_path, '/.*/logs_[0-9]+.json')),
s AS (SELECT line_id, CASE WHEN record <> '' AND rtrim(record, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(record, ' '), ' ') END AS toks FROM l),
t AS (SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM s)
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS count
FROM t
