SELECT payment_type, sum(tip_amount::DECIMAL(18, 2))::DOUBLE / count(tip_amount) AS average_tip,
    count(*) AS trip_count
FROM trips
GROUP BY ALL
