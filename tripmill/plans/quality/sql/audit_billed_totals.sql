WITH gaps AS (
    SELECT file_month, vendorid,
        total_amount::DECIMAL(18, 2) - coalesce(list_sum([
            fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, airport_fee
        ]::DECIMAL(18, 2)[]), 0) AS gap
    FROM trips
    WHERE total_amount IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY file_month, vendorid, gap) AS copies FROM gaps
)
SELECT file_month, vendorid, count(*) AS trip_count, count(*) FILTER (gap <> 0) AS mismatched_trips,
    sum(greatest(gap, 0))::DOUBLE AS overbilled, sum(greatest(-gap, 0))::DOUBLE AS underbilled,
    (first(gap ORDER BY copies DESC, gap) FILTER (gap <> 0))::DOUBLE AS usual_gap
FROM counted
GROUP BY ALL
