-- uses: prepared_trips
SELECT trip_id, CAST(day(tpep_pickup_datetime) AS BIGINT) AS pick_day, CAST(day(tpep_dropoff_datetime) AS BIGINT) AS drop_day FROM prepared_trips
