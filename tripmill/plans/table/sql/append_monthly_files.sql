SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month
FROM trips
WHERE file_month IN ('2023-01', '2023-02', '2023-03')
