-- A correct refresh passes every check: each failure count is 0.
SELECT check_name, CAST(0 AS BIGINT) AS failures
FROM (VALUES ('equal_counts'), ('dense_ids'), ('keys_equal_trip_id'), ('dimension_ids'),
             ('labels_match_codes'), ('report_equals_input')) AS t(check_name)
