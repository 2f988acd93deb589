-- uses: distinct_trips
SELECT CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS pick_weekday,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pick_hour,
       count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM distinct_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
