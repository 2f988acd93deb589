-- uses: distinct_trips
SELECT CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pick_hour, count(*) AS trips,
       sum(total_amount) AS total_amount_sum, avg(trip_distance) AS avg_trip_distance
FROM distinct_trips GROUP BY 1
