-- uses: distinct_trips
SELECT store_and_fwd_flag,
       CASE WHEN upper(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g')) IN ('Y', 'N')
            THEN upper(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g')) END AS cleaned,
       count(*) AS trips
FROM distinct_trips GROUP BY store_and_fwd_flag
