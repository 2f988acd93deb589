-- uses: prepared_trips
WITH n AS (
  SELECT trip_id, payment_type, fare_amount, total_amount,
         CAST((coalesce(fare_amount, 0) < 0)::INT + (coalesce(extra, 0) < 0)::INT + (coalesce(mta_tax, 0) < 0)::INT
              + (coalesce(tip_amount, 0) < 0)::INT + (coalesce(tolls_amount, 0) < 0)::INT
              + (coalesce(improvement_surcharge, 0) < 0)::INT + (coalesce(total_amount, 0) < 0)::INT
              + (coalesce(congestion_surcharge, 0) < 0)::INT AS BIGINT) AS negative_columns
  FROM prepared_trips
)
SELECT * FROM n WHERE negative_columns > 0
