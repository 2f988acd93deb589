-- uses: prepared_trips
WITH p AS (
  SELECT trip_id, 'pickup' AS point, pickup_longitude AS longitude, pickup_latitude AS latitude FROM prepared_trips
  UNION ALL
  SELECT trip_id, 'dropoff', dropoff_longitude, dropoff_latitude FROM prepared_trips
)
SELECT trip_id, point, longitude, latitude FROM p
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)
  AND NOT (longitude BETWEEN -74.30 AND -73.60 AND latitude BETWEEN 40.45 AND 41.05)
