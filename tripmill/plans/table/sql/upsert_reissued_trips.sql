WITH reissued AS (
    SELECT * FROM trips WHERE false
    UNION ALL BY NAME
    SELECT * EXCLUDE (booking_channel) FROM trips_reissued
), sides AS (
    SELECT *, false AS incoming FROM trips UNION ALL SELECT *, true FROM reissued
)
SELECT * EXCLUDE (incoming), strftime(tpep_pickup_datetime, '%Y-%m') AS month,
    CASE WHEN NOT incoming THEN 'kept'
        WHEN bool_and(incoming) OVER same_key THEN 'inserted'
        ELSE 'replaced' END AS merge_action
FROM sides
WINDOW same_key AS (
    PARTITION BY file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        pulocationid, dolocationid
)
QUALIFY incoming OR NOT bool_or(incoming) OVER same_key
