-- uses: distinct_trips
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
       END AS payment_type_name,
       count(*) AS trips, sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum,
       sum(total_amount) AS total_sum
FROM distinct_trips GROUP BY payment_type
