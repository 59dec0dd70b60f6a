SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM trips WHERE file_month = '2023-01'
UNION ALL BY NAME
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM trips_reissued
