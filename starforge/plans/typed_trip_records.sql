-- Every trip_records row with both timestamp texts parsed.
SELECT record_id, source_file, line_number, VendorID,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
       passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID,
       store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge
FROM trip_records
