-- uses: distinct_trips
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE RatecodeID IN (2, 3)) AS airport_trips,
       count(*) FILTER (WHERE RatecodeID IN (2, 3)) / count(*) AS airport_share
FROM distinct_trips GROUP BY 1
