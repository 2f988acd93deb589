-- uses: prepared_trips
SELECT trip_id AS pickup_location_id, pickup_latitude, pickup_longitude FROM prepared_trips
