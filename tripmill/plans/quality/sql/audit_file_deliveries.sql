WITH copies AS (
    SELECT *, count(*) AS copies FROM trips GROUP BY ALL
), sightings AS (
    SELECT *, min(file_month) OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
            trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, total_amount
    ) AS first_file, strftime(tpep_pickup_datetime, '%Y-%m') AS month
    FROM copies
)
SELECT file_month, month,
    date_diff('month', (month || '-01')::DATE, (file_month || '-01')::DATE)::INT AS months_late,
    sum(copies)::BIGINT AS trip_count,
    (sum(copies) - count(*))::BIGINT AS repeated_rows,
    coalesce(sum(copies) FILTER (first_file < file_month), 0)::BIGINT AS resent_rows
FROM sightings
GROUP BY file_month, month
