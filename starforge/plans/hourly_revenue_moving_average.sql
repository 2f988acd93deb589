-- uses: distinct_trips
WITH hourly AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS slot_start,
         coalesce(sum(total_amount), 0.0) AS total_sum
  FROM distinct_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT slot_start, total_sum,
       sum(total_sum) OVER (ORDER BY CAST(epoch(slot_start) / 3600 AS BIGINT)
                            RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) / 24.0 AS moving_avg_24h
FROM hourly
