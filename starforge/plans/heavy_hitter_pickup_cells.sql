-- uses: distinct_trips
-- Exact counts of the cells holding at least 1% of located trips.
WITH located AS (
  SELECT CAST(floor(round(pickup_longitude * 1000000) / 10000) AS BIGINT) AS cell_lon,
         CAST(floor(round(pickup_latitude * 1000000) / 10000) AS BIGINT) AS cell_lat
  FROM distinct_trips
  WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
)
SELECT cell_lon, cell_lat, count(*) AS approx_trips
FROM located GROUP BY 1, 2
HAVING count(*) >= 0.01 * (SELECT count(*) FROM located)
