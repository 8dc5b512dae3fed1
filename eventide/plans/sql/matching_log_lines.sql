-- Lines of files whose whole path matches the log pattern.
SELECT line_id, file_path, line_no, record FROM log_lines
WHERE regexp_full_match(file_path, '/.*/logs_[0-9]+.json')
