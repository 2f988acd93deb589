-- uses: distinct_trips
WITH daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID, sum(total_amount) AS total_sum
  FROM distinct_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND VendorID IS NOT NULL
  GROUP BY 1, 2
)
SELECT pickup_date, VendorID, total_sum,
       dense_rank() OVER (PARTITION BY pickup_date ORDER BY total_sum DESC NULLS LAST) AS rank
FROM daily
