WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, payment_type, total_amount
    ) AS copy_no
    FROM trips
    WHERE total_amount <> 0
), marked AS (
    SELECT *, count(*) OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, payment_type, abs(total_amount), copy_no
    ) = 2 AS paired
    FROM copies
)
SELECT pulocationid, payment_type,
    count(*) FILTER (total_amount > 0 AND NOT paired) AS net_trips,
    coalesce(
        sum(total_amount::DECIMAL(18, 2)) FILTER (total_amount > 0 AND NOT paired), 0
    )::DOUBLE AS net_revenue,
    count(*) FILTER (total_amount < 0 AND paired) AS reversed_trips,
    count(*) FILTER (total_amount < 0 AND NOT paired) AS lone_reversals
FROM marked
GROUP BY ALL
