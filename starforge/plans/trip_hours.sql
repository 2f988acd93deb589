-- uses: prepared_trips
SELECT trip_id, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pick_hour, CAST(hour(tpep_dropoff_datetime) AS BIGINT) AS drop_hour FROM prepared_trips
