-- uses: prepared_trips
SELECT trip_id AS dropoff_location_id, dropoff_latitude, dropoff_longitude FROM prepared_trips
