SELECT pulocationid, tpep_pickup_datetime, fare_amount,
    count(*) OVER past_hour AS trips_past_hour,
    (sum(fare_amount::DECIMAL(18, 2)) OVER past_hour)::DOUBLE AS fare_past_hour,
    (micros - max(micros) OVER past) / 1000000 AS seconds_since_previous
FROM (SELECT *, epoch_us(tpep_pickup_datetime) AS micros FROM trips)
WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
WINDOW past_hour AS (
    PARTITION BY pulocationid ORDER BY micros RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
), past AS (
    PARTITION BY pulocationid ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
UNION ALL
SELECT pulocationid, tpep_pickup_datetime, fare_amount, NULL, NULL, NULL
FROM trips
WHERE pulocationid IS NULL OR tpep_pickup_datetime IS NULL
