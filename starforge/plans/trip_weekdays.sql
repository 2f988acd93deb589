-- uses: prepared_trips
SELECT trip_id, CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS pick_weekday, CAST(isodow(tpep_dropoff_datetime) - 1 AS BIGINT) AS drop_weekday FROM prepared_trips
