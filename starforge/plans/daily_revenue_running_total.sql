-- uses: distinct_trips
WITH daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
         coalesce(sum(total_amount), 0.0) AS total_sum
  FROM distinct_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT pickup_date, trips, total_sum,
       sum(total_sum) OVER (ORDER BY pickup_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM daily
