WITH n AS (
  SELECT notice_id, any_value(file_name) AS file_name, any_value(landed_at) AS landed_at,
         any_value(size_bytes) AS size_bytes, count(*) AS copies
  FROM landing_files GROUP BY notice_id
)
SELECT CAST(landed_at AS DATE) AS landing_date,
       count(*) FILTER (WHERE ends_with(file_name, '.csv')) AS data_files,
       coalesce(sum(size_bytes) FILTER (WHERE ends_with(file_name, '.csv')), 0) AS data_bytes,
       count(*) FILTER (WHERE NOT ends_with(file_name, '.csv')) AS side_objects,
       sum(copies - 1) AS redelivered
FROM n GROUP BY 1
