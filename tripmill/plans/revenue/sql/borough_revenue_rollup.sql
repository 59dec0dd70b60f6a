WITH placed AS (
    SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month, borough AS pickupborough
    FROM trips JOIN zones ON pulocationid = locationid
)
SELECT
    (3 - grouping(month) - grouping(pickupborough) - grouping(payment_type))::INT AS rollup_level,
    month, pickupborough, payment_type, count(*) AS trip_count,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    sum(tip_amount::DECIMAL(18, 2))::DOUBLE / count(tip_amount) AS average_tip
FROM placed
GROUP BY ROLLUP (month, pickupborough, payment_type)
HAVING count(*) > 0
