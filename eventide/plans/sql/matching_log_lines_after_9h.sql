-- Lines of matching files that appeared at or after 09:00 UTC.
SELECT line_id, file_path, record FROM log_lines
WHERE regexp_full_match(file_path, '/.*/logs_[0-9]+.json')
  AND file_time >= TIMESTAMPTZ '2026-03-02 09:00:00+00'
