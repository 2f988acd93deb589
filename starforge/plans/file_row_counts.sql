-- uses: typed_trip_records
WITH per_trip AS (
  SELECT source_file, count(*) AS n, min(line_number) AS lo, max(line_number) AS hi, min(record_id) AS rid
  FROM typed_trip_records
  GROUP BY source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag,
           dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
)
SELECT source_file, sum(n) AS rows, count(*) AS distinct_trips, min(lo) AS first_line,
       max(hi) AS last_line, min(rid) AS first_record_id
FROM per_trip GROUP BY source_file
