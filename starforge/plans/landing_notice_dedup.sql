SELECT DISTINCT notice_id, file_name, landed_at, size_bytes, content_type, checksum FROM landing_files
