-- uses: distinct_trips
SELECT RatecodeID,
       CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
                       WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare'
                       WHEN 6 THEN 'Group ride' END AS rate_code_name,
       count(*) AS trips, avg(fare_amount) AS avg_fare_amount, avg(trip_distance) AS avg_trip_distance
FROM distinct_trips GROUP BY RatecodeID
