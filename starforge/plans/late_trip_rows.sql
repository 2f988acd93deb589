WITH notices AS (SELECT DISTINCT file_name, landed_at, notice_id FROM landing_files),
r AS (
  SELECT t.record_id, t.source_file, CAST(t.tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime, n.landed_at
  FROM trip_records t JOIN notices n ON n.file_name = t.source_file
  WHERE t.tpep_pickup_datetime IS NOT NULL
)
SELECT record_id, source_file, tpep_pickup_datetime, landed_at,
       date_diff('day', CAST(tpep_pickup_datetime AS DATE), CAST(landed_at AS DATE)) AS days_late
FROM r
WHERE date_diff('day', CAST(tpep_pickup_datetime AS DATE), CAST(landed_at AS DATE)) > 1
