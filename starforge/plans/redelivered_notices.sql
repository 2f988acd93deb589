SELECT notice_id, any_value(file_name) AS file_name, count(*) AS deliveries
FROM landing_files GROUP BY notice_id HAVING count(*) > 1
