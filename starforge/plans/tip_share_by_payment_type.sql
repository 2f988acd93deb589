-- uses: distinct_trips
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       sum(tip_amount) / sum(fare_amount) AS tip_to_fare
FROM distinct_trips
WHERE fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY payment_type
