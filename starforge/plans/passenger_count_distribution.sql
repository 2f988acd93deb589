-- uses: distinct_trips
SELECT passenger_count, count(*) AS trips,
       count(*) / (SELECT count(*) FROM distinct_trips) AS share
FROM distinct_trips GROUP BY passenger_count
