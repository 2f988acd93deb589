-- uses: typed_trip_records
SELECT record_id, tpep_pickup_datetime, tpep_dropoff_datetime FROM typed_trip_records
