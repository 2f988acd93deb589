-- uses: distinct_trips
SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(total_amount) AS total_amount_sum
FROM distinct_trips GROUP BY 1, 2
