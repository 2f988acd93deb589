SELECT DISTINCT file_name, landed_at, size_bytes,
       CASE WHEN starts_with(file_name, 'landing/trips/') THEN 'trips'
            WHEN starts_with(file_name, 'landing/uploads/') THEN 'upload' END AS kind
FROM landing_files WHERE ends_with(file_name, '.csv')
