WITH heard AS (
    SELECT DISTINCT VendorID, date_trunc('hour', CAST(tpep_pickup_datetime AS TIMESTAMP)) AS hour
    FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL
), active AS (
    SELECT hour, row_number() OVER (ORDER BY hour) AS place FROM (SELECT DISTINCT hour FROM heard)
), own AS (
    SELECT VendorID, place, lead(place) OVER w AS next_place, lead(hour) OVER w AS resumed_at
    FROM heard JOIN active USING (hour) WHERE VendorID IS NOT NULL
    WINDOW w AS (PARTITION BY VendorID ORDER BY hour)
), runs AS (
    SELECT *, coalesce(next_place, (SELECT max(place) + 1 FROM active)) - place - 1 AS silent_hours FROM own
)
SELECT VendorID, a.hour AS silent_from, silent_hours, resumed_at
FROM runs r JOIN active a ON a.place = r.place + 1
WHERE silent_hours >= 6
