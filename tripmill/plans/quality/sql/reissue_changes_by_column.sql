WITH editions AS (
    SELECT *, false AS is_new FROM trips
    UNION ALL BY NAME
    SELECT * EXCLUDE (booking_channel), true AS is_new FROM trips_reissued
), single AS (
    SELECT is_new, file_month,
        [
            vendorid::VARCHAR, tpep_pickup_datetime::VARCHAR, tpep_dropoff_datetime::VARCHAR,
            pulocationid::VARCHAR, dolocationid::VARCHAR
        ]::VARCHAR AS trip_key,
        COLUMNS(* EXCLUDE (
            is_new, file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
            pulocationid, dolocationid
        ))::VARCHAR
    FROM editions
    QUALIFY count(*) OVER (PARTITION BY is_new, file_month, trip_key) = 1
), cells AS (
    FROM single UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (is_new, file_month, trip_key)))
    )
)
SELECT file_month, column_name, count(*) AS matched_trips,
    count(*) FILTER (was.cell IS DISTINCT FROM now.cell) AS changed_trips,
    count(*) FILTER (was.cell IS NULL AND now.cell IS NOT NULL) AS filled_trips,
    count(*) FILTER (was.cell IS NOT NULL AND now.cell IS NULL) AS cleared_trips
FROM cells AS was JOIN cells AS now USING (file_month, trip_key, column_name)
WHERE now.is_new AND NOT was.is_new
GROUP BY ALL
