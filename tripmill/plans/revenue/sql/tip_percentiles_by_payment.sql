SELECT payment_type, count(*) AS trip_count,
    quantile_cont(tip_amount / fare_amount, 0.25) AS rate_p25,
    quantile_cont(tip_amount / fare_amount, 0.5) AS rate_p50,
    quantile_cont(tip_amount / fare_amount, 0.9) AS rate_p90,
    quantile_cont(tip_amount / fare_amount, 0.99) AS rate_p99
FROM trips
WHERE fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY ALL
