-- uses: distinct_trips
SELECT CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pick_hour, count(*) AS trips,
       avg(fare_amount / trip_distance) AS avg_fare_per_mile
FROM distinct_trips
WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND fare_amount IS NOT NULL
GROUP BY 1
