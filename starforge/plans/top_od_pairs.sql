-- uses: distinct_trips
WITH pairs AS (
  SELECT CAST(floor(round(pickup_longitude * 1000000) / 10000) AS BIGINT) AS pickup_cell_lon,
         CAST(floor(round(pickup_latitude * 1000000) / 10000) AS BIGINT) AS pickup_cell_lat,
         CAST(floor(round(dropoff_longitude * 1000000) / 10000) AS BIGINT) AS dropoff_cell_lon,
         CAST(floor(round(dropoff_latitude * 1000000) / 10000) AS BIGINT) AS dropoff_cell_lat,
         count(*) AS trips
  FROM distinct_trips
  WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
    AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
  GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT row_number() OVER (ORDER BY trips DESC, pickup_cell_lon, pickup_cell_lat,
                                     dropoff_cell_lon, dropoff_cell_lat) AS rank, *
  FROM pairs
)
SELECT rank, pickup_cell_lon, pickup_cell_lat, dropoff_cell_lon, dropoff_cell_lat, trips
FROM ranked WHERE rank <= 50
