WITH dated AS (
    SELECT *, tpep_pickup_datetime < (file_month || '-01')::TIMESTAMP - INTERVAL 24 HOUR AS too_late
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pulocationid,
    count(*) FILTER (NOT too_late) AS trip_count,
    (sum(fare_amount::DECIMAL(18, 2)) FILTER (NOT too_late))::DOUBLE AS total_fare,
    count(*) FILTER (too_late) AS late_count
FROM dated
GROUP BY ALL
