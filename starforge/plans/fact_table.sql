-- uses: prepared_trips
-- The fact table: every dimension key equals trip_id.
SELECT trip_id, VendorID, trip_id AS datetime_id, trip_id AS passenger_count_id,
       trip_id AS trip_distance_id, trip_id AS rate_code_id, store_and_fwd_flag,
       trip_id AS pickup_location_id, trip_id AS dropoff_location_id, trip_id AS payment_type_id,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
FROM prepared_trips
