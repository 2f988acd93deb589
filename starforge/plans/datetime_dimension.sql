-- uses: prepared_trips
SELECT trip_id AS datetime_id,
       tpep_pickup_datetime,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pick_hour,
       CAST(day(tpep_pickup_datetime) AS BIGINT) AS pick_day,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS pick_month,
       CAST(year(tpep_pickup_datetime) AS BIGINT) AS pick_year,
       CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS pick_weekday,
       tpep_dropoff_datetime,
       CAST(hour(tpep_dropoff_datetime) AS BIGINT) AS drop_hour,
       CAST(day(tpep_dropoff_datetime) AS BIGINT) AS drop_day,
       CAST(month(tpep_dropoff_datetime) AS BIGINT) AS drop_month,
       CAST(year(tpep_dropoff_datetime) AS BIGINT) AS drop_year,
       CAST(isodow(tpep_dropoff_datetime) - 1 AS BIGINT) AS drop_weekday
FROM prepared_trips
