SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM trips
