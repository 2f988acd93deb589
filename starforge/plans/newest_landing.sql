-- uses: typed_trip_records
WITH newest AS (
  SELECT DISTINCT file_name, landed_at FROM landing_files
  WHERE starts_with(file_name, 'landing/trips/') AND ends_with(file_name, '.csv')
  ORDER BY landed_at DESC, file_name DESC LIMIT 1
), mine AS (
  SELECT * FROM typed_trip_records WHERE source_file = (SELECT file_name FROM newest)
), per_trip AS (
  SELECT count(*) AS n FROM mine
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude,
           dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge
)
SELECT file_name, landed_at, (SELECT coalesce(sum(n), 0) FROM per_trip) AS rows,
       (SELECT count(*) FROM per_trip) AS trips
FROM newest
