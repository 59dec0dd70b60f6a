WITH marked AS (
    SELECT *, file_month = (SELECT max(file_month) FROM trips) AS is_new,
        fare_amount::DECIMAL(18, 2) AS fare
    FROM trips
)
SELECT pulocationid, tpep_pickup_datetime, fare_amount, is_new,
    CASE WHEN NOT is_new
        THEN sum(CASE WHEN NOT is_new THEN fare END) OVER so_far END::DOUBLE AS previous_total,
    (sum(fare) OVER so_far)::DOUBLE AS running_total_fare
FROM marked
WINDOW so_far AS (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime NULLS FIRST)
