SELECT pulocationid, tpep_pickup_datetime, fare_amount,
    (sum(fare_amount::DECIMAL(18, 2)) OVER so_far)::DOUBLE AS running_total_fare
FROM trips
WINDOW so_far AS (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime NULLS FIRST)
