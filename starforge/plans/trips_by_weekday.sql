-- uses: distinct_trips
SELECT CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS pick_weekday, count(*) AS trips,
       avg(total_amount) AS avg_total_amount
FROM distinct_trips GROUP BY 1
