-- uses: prepared_trips
WITH s AS (
  SELECT trip_id, trip_distance,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_seconds
  FROM prepared_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL
)
SELECT trip_id, trip_distance, duration_seconds, trip_distance / (duration_seconds / 3600.0) AS speed_mph
FROM s
WHERE duration_seconds > 0 AND trip_distance / (duration_seconds / 3600.0) > 100
