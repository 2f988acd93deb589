-- uses: distinct_trips
SELECT VendorID, count(*) AS trips,
       count(*) FILTER (WHERE upper(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g')) = 'Y') AS forwarded_trips,
       count(*) FILTER (WHERE upper(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g')) = 'Y') / count(*) AS forwarded_share
FROM distinct_trips GROUP BY VendorID
