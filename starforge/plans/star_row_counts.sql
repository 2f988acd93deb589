-- uses: prepared_trips
-- After a complete refresh every star table holds one row per trip.
SELECT 'datetime_dim' AS table_name, count(*) AS row_count FROM prepared_trips
UNION ALL SELECT 'passenger_count_dim', count(*) FROM prepared_trips
UNION ALL SELECT 'trip_distance_dim', count(*) FROM prepared_trips
UNION ALL SELECT 'rate_code_dim', count(*) FROM prepared_trips
UNION ALL SELECT 'pickup_location_dim', count(*) FROM prepared_trips
UNION ALL SELECT 'dropoff_location_dim', count(*) FROM prepared_trips
UNION ALL SELECT 'payment_type_dim', count(*) FROM prepared_trips
UNION ALL SELECT 'fact_table', count(*) FROM prepared_trips
