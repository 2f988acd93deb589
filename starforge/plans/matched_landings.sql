SELECT t.record_id, n.notice_id, t.source_file, n.landed_at
FROM trip_records t
JOIN (SELECT DISTINCT notice_id, file_name, landed_at FROM landing_files) n ON t.source_file = n.file_name
