-- Per data column of trip_records, rows holding a true null.
SELECT 'VendorID' AS column_name, count(*) - count(VendorID) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'tpep_pickup_datetime' AS column_name, count(*) - count(tpep_pickup_datetime) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'tpep_dropoff_datetime' AS column_name, count(*) - count(tpep_dropoff_datetime) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'passenger_count' AS column_name, count(*) - count(passenger_count) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'trip_distance' AS column_name, count(*) - count(trip_distance) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'pickup_longitude' AS column_name, count(*) - count(pickup_longitude) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'pickup_latitude' AS column_name, count(*) - count(pickup_latitude) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'RatecodeID' AS column_name, count(*) - count(RatecodeID) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'store_and_fwd_flag' AS column_name, count(*) - count(store_and_fwd_flag) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'dropoff_longitude' AS column_name, count(*) - count(dropoff_longitude) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'dropoff_latitude' AS column_name, count(*) - count(dropoff_latitude) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'payment_type' AS column_name, count(*) - count(payment_type) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'fare_amount' AS column_name, count(*) - count(fare_amount) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'extra' AS column_name, count(*) - count(extra) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'mta_tax' AS column_name, count(*) - count(mta_tax) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'tip_amount' AS column_name, count(*) - count(tip_amount) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'tolls_amount' AS column_name, count(*) - count(tolls_amount) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'improvement_surcharge' AS column_name, count(*) - count(improvement_surcharge) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'total_amount' AS column_name, count(*) - count(total_amount) AS null_rows, count(*) AS total_rows FROM trip_records
UNION ALL SELECT 'congestion_surcharge' AS column_name, count(*) - count(congestion_surcharge) AS null_rows, count(*) AS total_rows FROM trip_records
