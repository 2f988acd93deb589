-- uses: distinct_trips
SELECT CASE WHEN trip_distance IS NULL THEN 'missing'
            WHEN trip_distance < 0 THEN 'negative'
            WHEN trip_distance = 0 THEN 'zero'
            WHEN trip_distance < 1 THEN 'under_1'
            WHEN trip_distance < 2 THEN '1_to_2'
            WHEN trip_distance < 5 THEN '2_to_5'
            WHEN trip_distance < 10 THEN '5_to_10'
            WHEN trip_distance < 20 THEN '10_to_20'
            ELSE '20_plus' END AS band,
       count(*) AS trips, avg(fare_amount) AS avg_fare_amount, avg(total_amount) AS avg_total_amount
FROM distinct_trips GROUP BY 1
