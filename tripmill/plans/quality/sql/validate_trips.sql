SELECT file_month,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup_time'
        WHEN locationid IS NULL THEN 'unknown_zone'
        WHEN payment_type IS NULL THEN 'no_payment_type'
        WHEN fare_amount IS NULL OR tip_amount IS NULL OR total_amount IS NULL THEN 'no_amount'
        WHEN fare_amount < 0 OR tip_amount < 0 OR total_amount < 0 THEN 'negative_amount'
        ELSE 'ok' END AS verdict,
    count(*) AS trip_count, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM trips LEFT JOIN zones ON pulocationid = locationid
GROUP BY ALL
