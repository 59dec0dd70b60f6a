WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count,
        sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
    FROM trips
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT pickup.borough AS pickupborough,
    row_number() OVER (
        PARTITION BY pickup.borough ORDER BY total_revenue DESC, pulocationid, dolocationid
    )::INT AS route_rank,
    pulocationid, pickup.zone AS pickup_zone, dolocationid, dropoff.borough AS dropoffborough,
    dropoff.zone AS dropoff_zone, trip_count, total_revenue
FROM routes
JOIN zones AS pickup ON pickup.locationid = pulocationid
JOIN zones AS dropoff ON dropoff.locationid = dolocationid
QUALIFY route_rank <= 10
