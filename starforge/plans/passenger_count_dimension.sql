-- uses: prepared_trips
SELECT trip_id AS passenger_count_id, passenger_count FROM prepared_trips
