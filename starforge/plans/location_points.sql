-- uses: prepared_trips
SELECT trip_id AS location_id,
       CASE WHEN pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
            THEN printf('POINT(%.6f %.6f)', pickup_longitude + 0.0, pickup_latitude + 0.0) END AS pickup_location,
       CASE WHEN dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
            THEN printf('POINT(%.6f %.6f)', dropoff_longitude + 0.0, dropoff_latitude + 0.0) END AS dropoff_location
FROM prepared_trips
