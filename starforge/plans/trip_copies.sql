-- uses: typed_trip_records
-- Per distinct trip: its first received row and how many rows it had.
WITH trips AS (
  SELECT min(record_id) AS first_record_id, count(*) AS copies
  FROM typed_trip_records
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude,
           dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge
)
SELECT t.first_record_id, r.source_file, r.line_number, t.copies
FROM trips t JOIN trip_records r ON r.record_id = t.first_record_id
