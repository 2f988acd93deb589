-- uses: typed_trip_records
-- Dense ids follow each trip's first record_id.
WITH trips AS (
  SELECT min(record_id) AS first_record_id
  FROM typed_trip_records
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude,
           dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge
)
SELECT first_record_id, CAST(row_number() OVER (ORDER BY first_record_id) - 1 AS BIGINT) AS trip_id FROM trips
