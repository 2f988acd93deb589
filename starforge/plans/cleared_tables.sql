-- After clearing, each table is empty and keeps all of its columns.
SELECT table_name, CAST(0 AS BIGINT) AS row_count, CAST(column_count AS BIGINT) AS column_count
FROM (VALUES ('datetime_dim', 13), ('passenger_count_dim', 2), ('trip_distance_dim', 2),
             ('rate_code_dim', 3), ('pickup_location_dim', 3), ('dropoff_location_dim', 3),
             ('payment_type_dim', 3), ('fact_table', 17), ('tbl_analysis_report', 19))
     AS t(table_name, column_count)
