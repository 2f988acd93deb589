-- uses: prepared_trips
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_seconds
FROM prepared_trips
WHERE tpep_dropoff_datetime < tpep_pickup_datetime
