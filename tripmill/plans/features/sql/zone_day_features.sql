WITH days AS (
    SELECT locationid, borough,
        unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY))::DATE
            AS pickup_date
    FROM zones
), seen AS (
    SELECT *, pickup_date - tpep_pickup_datetime::DATE AS age
    FROM days LEFT JOIN trips ON pulocationid = locationid
        AND tpep_pickup_datetime::DATE BETWEEN pickup_date - 7 AND pickup_date
)
SELECT locationid, pickup_date, borough, count(*) FILTER (age = 0) AS trip_count,
    coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (age = 0), 0)::DOUBLE AS total_revenue,
    avg(tip_amount::DECIMAL(18, 2)) FILTER (age = 0) AS average_tip,
    count(*) FILTER (age = 0 AND payment_type = 1) / nullif(trip_count, 0) AS card_share,
    count(*) FILTER (age < 7) AS trips_7d,
    coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (age < 7), 0)::DOUBLE AS revenue_7d,
    count(*) FILTER (age = 7) AS trips_week_ago
FROM seen
GROUP BY locationid, pickup_date, borough
