-- uses: prepared_trips
WITH c AS (
  SELECT trip_id, total_amount, fare_amount,
         CAST(round(total_amount * 100) AS BIGINT) AS total_cents,
         coalesce(CAST(round(fare_amount * 100) AS BIGINT), 0) + coalesce(CAST(round(extra * 100) AS BIGINT), 0)
         + coalesce(CAST(round(mta_tax * 100) AS BIGINT), 0) + coalesce(CAST(round(tip_amount * 100) AS BIGINT), 0)
         + coalesce(CAST(round(tolls_amount * 100) AS BIGINT), 0)
         + coalesce(CAST(round(improvement_surcharge * 100) AS BIGINT), 0)
         + coalesce(CAST(round(congestion_surcharge * 100) AS BIGINT), 0) AS parts_cents
  FROM prepared_trips
)
SELECT trip_id, total_amount, parts_cents / 100.0 AS parts_total, total_cents - parts_cents AS difference_cents
FROM c
WHERE total_amount IS NOT NULL AND fare_amount IS NOT NULL AND total_cents <> parts_cents
