WITH numbers AS (
    SELECT file_month, COLUMNS(
        * EXCLUDE (file_month, store_and_fwd_flag, tpep_pickup_datetime, tpep_dropoff_datetime)
    )::VARCHAR
    FROM trips
)
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value::DOUBLE < 0) AS negative_count, count(DISTINCT value) AS distinct_count,
    min(value::DOUBLE) AS min_value, max(value::DOUBLE) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
GROUP BY ALL
