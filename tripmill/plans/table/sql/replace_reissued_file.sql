WITH reissued AS (
    SELECT * FROM trips WHERE false
    UNION ALL BY NAME
    SELECT * EXCLUDE (booking_channel) FROM trips_reissued
)
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month
FROM (
    SELECT * FROM trips WHERE file_month NOT IN (SELECT file_month FROM reissued)
    UNION ALL
    SELECT * FROM reissued
)
