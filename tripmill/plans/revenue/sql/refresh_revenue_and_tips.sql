WITH states AS (
    SELECT run_number::INT AS run_number, trips.*, strftime(tpep_pickup_datetime, '%Y-%m') AS month
    FROM generate_series(1, 4) AS runs(run_number)
    JOIN trips ON file_month = '2023-01'
        OR (file_month = '2023-02' AND run_number >= 2)
        OR (file_month = '2023-03' AND run_number >= 3)
    WHERE run_number < 4 OR strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM '2023-01'
)
SELECT run_number, pulocationid, payment_type, count(*) AS trip_count,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    sum(tip_amount::DECIMAL(18, 2))::DOUBLE / count(tip_amount) AS average_tip
FROM states
GROUP BY ALL
