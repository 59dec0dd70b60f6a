WITH dated AS (
    SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month
    FROM trips
    WHERE file_month IN ('2023-01', '2023-02', '2023-03')
), steps (step_no, last_file, deleted_month) AS (
    VALUES (1, '2023-01', ''), (2, '2023-02', ''), (3, '2023-03', ''),
        (4, '2023-03', '2023-01'), (5, '2023-01', '')
)
SELECT step_no, file_month, month, count(*) AS trip_count,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM steps JOIN dated ON file_month <= last_file AND month IS DISTINCT FROM deleted_month
GROUP BY ALL
