-- uses: prepared_trips
SELECT trip_id, CAST(year(tpep_pickup_datetime) AS BIGINT) AS pick_year, CAST(year(tpep_dropoff_datetime) AS BIGINT) AS drop_year FROM prepared_trips
