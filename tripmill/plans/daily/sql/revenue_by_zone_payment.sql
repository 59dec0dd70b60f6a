SELECT pulocationid, payment_type, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    count(*) AS trip_count
FROM trips
GROUP BY ALL
