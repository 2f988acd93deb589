-- uses: prepared_trips
SELECT trip_id, CAST(month(tpep_pickup_datetime) AS BIGINT) AS pick_month, CAST(month(tpep_dropoff_datetime) AS BIGINT) AS drop_month FROM prepared_trips
