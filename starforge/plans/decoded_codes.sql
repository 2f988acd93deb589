-- uses: prepared_trips
SELECT 'RatecodeID' AS code_list, RatecodeID AS code,
       CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
                       WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare'
                       WHEN 6 THEN 'Group ride' END AS name,
       count(*) AS trips
FROM prepared_trips GROUP BY RatecodeID
UNION ALL
SELECT 'payment_type', payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END,
       count(*)
FROM prepared_trips GROUP BY payment_type
