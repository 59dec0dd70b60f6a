WITH steps AS (
    SELECT DISTINCT file_month AS after_file,
        (file_month || '-01')::DATE - INTERVAL 1 MONTH AS window_start
    FROM trips
)
SELECT after_file, strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trip_count,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM steps JOIN trips ON file_month <= after_file
WHERE tpep_pickup_datetime IS NULL OR tpep_pickup_datetime >= window_start
GROUP BY ALL
