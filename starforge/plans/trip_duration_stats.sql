-- uses: distinct_trips
WITH d AS (
  SELECT VendorID,
         CASE WHEN tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
              THEN date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0 END AS minutes
  FROM distinct_trips
)
SELECT VendorID, count(minutes) AS timed_trips, avg(minutes) AS avg_minutes,
       min(minutes) AS min_minutes, max(minutes) AS max_minutes,
       count(*) FILTER (WHERE minutes < 0) AS negative_trips
FROM d GROUP BY VendorID
