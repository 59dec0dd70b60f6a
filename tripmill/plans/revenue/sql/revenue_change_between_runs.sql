WITH states AS (
    SELECT run_number::INT AS run_number, trips.*, strftime(tpep_pickup_datetime, '%Y-%m') AS month
    FROM generate_series(1, 4) AS runs(run_number)
    JOIN trips ON file_month = '2023-01'
        OR (file_month = '2023-02' AND run_number >= 2)
        OR (file_month = '2023-03' AND run_number >= 3)
    WHERE run_number < 4 OR strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM '2023-01'
), outputs AS (
    SELECT run_number, pulocationid, payment_type, count(*) AS trips,
        sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM states
    GROUP BY ALL
)
SELECT coalesce(new.run_number, old.run_number + 1) AS run_number,
    coalesce(new.pulocationid, old.pulocationid) AS pulocationid,
    coalesce(new.payment_type, old.payment_type) AS payment_type,
    CASE WHEN old.trips IS NULL THEN 'added'
        WHEN new.trips IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    coalesce(old.trips, 0) AS trips_before, coalesce(new.trips, 0) AS trips_after,
    old.revenue AS revenue_before, new.revenue AS revenue_after
FROM (SELECT * FROM outputs WHERE run_number < 4) AS old
FULL JOIN (SELECT * FROM outputs WHERE run_number > 1) AS new
    ON new.run_number = old.run_number + 1
    AND new.pulocationid IS NOT DISTINCT FROM old.pulocationid
    AND new.payment_type IS NOT DISTINCT FROM old.payment_type
WHERE old.trips IS DISTINCT FROM new.trips OR old.revenue IS DISTINCT FROM new.revenue
