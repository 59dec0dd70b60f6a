SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month
FROM trips
WHERE month IS DISTINCT FROM '2023-01'
