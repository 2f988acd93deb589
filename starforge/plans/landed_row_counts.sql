SELECT 'trip_records' AS table_name, count(*) AS row_count FROM trip_records
UNION ALL SELECT 'csv_lines', count(*) FROM csv_lines
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
