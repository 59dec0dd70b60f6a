WITH files AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_file
    FROM (SELECT DISTINCT file_month FROM trips)
    QUALIFY previous_file IS NOT NULL
), cells AS (
    SELECT * FROM (
        SELECT file_month AS source_file, COLUMNS([
            'pulocationid', 'payment_type',
            'fare_amount', 'tip_amount', 'total_amount', 'trip_distance'
        ])::VARCHAR
        FROM trips
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
), counts AS (
    SELECT file_month, previous_file, column_name, value,
        count(*) FILTER (source_file = file_month) AS new_rows,
        count(*) FILTER (source_file = previous_file) AS old_rows,
        count(value) FILTER (source_file = file_month) AS new_values,
        count(value) FILTER (source_file = previous_file) AS old_values
    FROM files JOIN cells ON source_file IN (file_month, previous_file)
    GROUP BY ALL
), gaps AS (
    SELECT *,
        abs(new_rows / sum(new_rows) OVER whole - old_rows / sum(old_rows) OVER whole) AS share_gap,
        abs(
            sum(new_values) OVER so_far / nullif(sum(new_values) OVER whole, 0)
            - sum(old_values) OVER so_far / nullif(sum(old_values) OVER whole, 0)
        ) AS cumulative_gap
    FROM counts
    WINDOW whole AS (PARTITION BY file_month, column_name),
        so_far AS (PARTITION BY file_month, column_name ORDER BY value::DOUBLE)
)
SELECT file_month, previous_file, column_name,
    CASE WHEN column_name IN ('pulocationid', 'payment_type') THEN sum(share_gap) / 2
        ELSE max(cumulative_gap) END AS drift
FROM gaps
GROUP BY file_month, previous_file, column_name
