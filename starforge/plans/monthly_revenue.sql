-- uses: distinct_trips
SELECT CAST(year(tpep_pickup_datetime) AS BIGINT) AS pick_year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS pick_month,
       count(*) AS trips, sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum,
       sum(total_amount) AS total_sum
FROM distinct_trips GROUP BY 1, 2
