WITH states AS (
    SELECT run_number::INT AS run_number, trips.*, strftime(tpep_pickup_datetime, '%Y-%m') AS month
    FROM generate_series(1, 5) AS runs(run_number)
    JOIN trips ON file_month = '2023-01'
        OR (file_month = '2023-02' AND run_number >= 2)
        OR (file_month = '2023-03' AND run_number >= 3)
    WHERE run_number < 4 OR strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM '2023-01'
), sizes AS (
    SELECT runs.run_number::INT AS run_number, count(file_month) AS trip_count,
        count(DISTINCT month) AS month_count
    FROM generate_series(1, 5) AS runs(run_number) LEFT JOIN states USING (run_number)
    GROUP BY 1
)
SELECT *, trip_count - lag(trip_count) OVER by_run AS delta,
    100 * (trip_count - lag(trip_count) OVER by_run)
        / nullif(lag(trip_count) OVER by_run, 0) AS pct_delta
FROM sizes
WINDOW by_run AS (ORDER BY run_number)
