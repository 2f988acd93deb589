-- uses: prepared_trips
WITH z AS (
  SELECT trip_id,
         coalesce(pickup_longitude = 0 AND pickup_latitude = 0, false) AS pickup_zero,
         coalesce(dropoff_longitude = 0 AND dropoff_latitude = 0, false) AS dropoff_zero
  FROM prepared_trips
)
SELECT * FROM z WHERE pickup_zero OR dropoff_zero
