WITH windows AS (
    SELECT *, (tpep_pickup_datetime::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, payment_type,
    count(*) AS trip_count,
    sum(tip_amount::DECIMAL(18, 2))::DOUBLE / count(tip_amount) AS average_tip
FROM windows
GROUP BY ALL
