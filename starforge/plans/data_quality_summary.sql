-- uses: distinct_trips
WITH notices AS (SELECT DISTINCT file_name, landed_at, notice_id FROM landing_files),
late AS (
  SELECT DISTINCT t.record_id
  FROM trip_records t JOIN notices n ON n.file_name = t.source_file
  WHERE t.tpep_pickup_datetime IS NOT NULL
    AND date_diff('day', CAST(CAST(t.tpep_pickup_datetime AS TIMESTAMP) AS DATE), CAST(n.landed_at AS DATE)) > 1
),
f AS (
  SELECT
    coalesce(total_amount IS NOT NULL AND fare_amount IS NOT NULL AND
      CAST(round(total_amount * 100) AS BIGINT) <>
        coalesce(CAST(round(fare_amount * 100) AS BIGINT), 0) + coalesce(CAST(round(extra * 100) AS BIGINT), 0)
        + coalesce(CAST(round(mta_tax * 100) AS BIGINT), 0) + coalesce(CAST(round(tip_amount * 100) AS BIGINT), 0)
        + coalesce(CAST(round(tolls_amount * 100) AS BIGINT), 0)
        + coalesce(CAST(round(improvement_surcharge * 100) AS BIGINT), 0)
        + coalesce(CAST(round(congestion_surcharge * 100) AS BIGINT), 0), false) AS fare_total_mismatch,
    coalesce(fare_amount < 0 OR extra < 0 OR mta_tax < 0 OR tip_amount < 0 OR tolls_amount < 0
             OR improvement_surcharge < 0 OR total_amount < 0 OR congestion_surcharge < 0, false) AS negative_amount,
    coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false) AS dropoff_before_pickup,
    coalesce(pickup_longitude = 0 AND pickup_latitude = 0, false)
      OR coalesce(dropoff_longitude = 0 AND dropoff_latitude = 0, false) AS zero_coordinates,
    coalesce(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) > 0 AND trip_distance IS NOT NULL
      AND trip_distance / (date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0) > 100, false)
      AS speed_over_100mph,
    coalesce(pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
             AND NOT (pickup_longitude = 0 AND pickup_latitude = 0)
             AND NOT (pickup_longitude BETWEEN -74.30 AND -73.60 AND pickup_latitude BETWEEN 40.45 AND 41.05), false)
      OR coalesce(dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
             AND NOT (dropoff_longitude = 0 AND dropoff_latitude = 0)
             AND NOT (dropoff_longitude BETWEEN -74.30 AND -73.60 AND dropoff_latitude BETWEEN 40.45 AND 41.05), false)
      AS outside_box,
    (RatecodeID IS NULL OR RatecodeID NOT BETWEEN 1 AND 6 OR payment_type IS NULL OR payment_type NOT BETWEEN 1 AND 6)
      AS unknown_code,
    tpep_pickup_datetime IS NULL AS null_pickup,
    record_id IN (SELECT record_id FROM late) AS late_arrival
  FROM distinct_trips
), c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE fare_total_mismatch) AS fare_total_mismatch,
         count(*) FILTER (WHERE negative_amount) AS negative_amount,
         count(*) FILTER (WHERE dropoff_before_pickup) AS dropoff_before_pickup,
         count(*) FILTER (WHERE zero_coordinates) AS zero_coordinates,
         count(*) FILTER (WHERE speed_over_100mph) AS speed_over_100mph,
         count(*) FILTER (WHERE outside_box) AS outside_box,
         count(*) FILTER (WHERE unknown_code) AS unknown_code,
         count(*) FILTER (WHERE null_pickup) AS null_pickup,
         count(*) FILTER (WHERE late_arrival) AS late_arrival
  FROM f
)
SELECT check_name, failing_trips, failing_trips / total AS share
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (total)) INTO NAME check_name VALUE failing_trips)
