-- uses: distinct_trips
SELECT CAST(floor(round(pickup_longitude * 1000000) / 10000) AS BIGINT) AS cell_lon,
       CAST(floor(round(pickup_latitude * 1000000) / 10000) AS BIGINT) AS cell_lat,
       count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM distinct_trips
WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
GROUP BY 1, 2
