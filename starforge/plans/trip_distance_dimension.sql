-- uses: prepared_trips
SELECT trip_id AS trip_distance_id, trip_distance FROM prepared_trips
