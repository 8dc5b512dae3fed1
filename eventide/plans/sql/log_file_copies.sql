WITH files AS (
  SELECT file_path, count(*) AS lines, min(file_time) AS file_time, list(record ORDER BY line_id) AS records
  FROM log_lines GROUP BY file_path
), pairs AS (
  SELECT a.file_path, a.lines, b.file_path AS copy_of, b.lines AS copy_of_lines,
         row_number() OVER (PARTITION BY a.file_path ORDER BY b.lines DESC, b.file_time, b.file_path) AS place
  FROM files a JOIN files b ON b.records[1:a.lines] = a.records
   AND (b.lines > a.lines OR b.file_time < a.file_time
        OR (b.file_time = a.file_time AND b.file_path < a.file_path))
  WHERE b.lines >= a.lines
)
SELECT file_path, lines, copy_of, copy_of_lines FROM pairs WHERE place = 1
