-- uses: distinct_trips
WITH points AS (
  SELECT pickup_longitude, pickup_latitude, count(*) AS trips
  FROM distinct_trips
  WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT row_number() OVER (ORDER BY trips DESC, pickup_longitude, pickup_latitude) AS rank, *
  FROM points
)
SELECT rank, pickup_longitude, pickup_latitude, trips FROM ranked WHERE rank <= 20
