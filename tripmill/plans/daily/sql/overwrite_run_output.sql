WITH inputs AS (
    SELECT '20230102' AS run_date, * FROM trips WHERE file_month IN ('2023-01', '2023-02')
    UNION ALL
    SELECT '20230103', * FROM trips
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM '2023-01'
)
SELECT run_date, pulocationid, payment_type,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue, count(*) AS trip_count
FROM inputs
GROUP BY ALL
