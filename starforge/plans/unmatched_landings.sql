WITH notices AS (SELECT DISTINCT notice_id, file_name, landed_at, size_bytes FROM landing_files),
received AS (
  SELECT source_file AS file_name FROM trip_records UNION SELECT file_name FROM csv_lines
)
SELECT file_name, 'no_rows' AS issue, landed_at, size_bytes FROM notices
WHERE ends_with(file_name, '.csv') AND file_name NOT IN (SELECT file_name FROM received)
UNION ALL
SELECT file_name, 'no_notice', CAST(NULL AS TIMESTAMP), CAST(NULL AS BIGINT) FROM received
WHERE file_name NOT IN (SELECT file_name FROM notices)
