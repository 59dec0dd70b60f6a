WITH dated AS (
    SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month
    FROM trips
    WHERE file_month IN ('2023-01', '2023-02', '2023-03')
)
SELECT kept_runs, month, count(*) FILTER (month IS DISTINCT FROM '2023-01') AS trip_count,
    count(*) FILTER (kept_runs = 2 OR month IS DISTINCT FROM '2023-01') AS stored_rows
FROM (SELECT month, unnest([2, 1]) AS kept_runs FROM dated)
GROUP BY ALL
