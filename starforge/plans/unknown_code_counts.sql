-- uses: distinct_trips
SELECT 'RatecodeID' AS code_list, RatecodeID AS code, count(*) AS trips
FROM distinct_trips WHERE RatecodeID IS NULL OR RatecodeID NOT BETWEEN 1 AND 6 GROUP BY 2
UNION ALL
SELECT 'payment_type', payment_type, count(*)
FROM distinct_trips WHERE payment_type IS NULL OR payment_type NOT BETWEEN 1 AND 6 GROUP BY 2
