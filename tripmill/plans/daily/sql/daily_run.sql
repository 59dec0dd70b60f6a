WITH lookup AS (
    SELECT *,
        CASE WHEN regexp_full_match(locationid, ' *[+-]?[0-9]+ *')
            THEN try_cast(locationid AS BIGINT) END AS zone_id
    FROM zone_lookup
), states AS (
    SELECT run_number::INT AS run_number, trips.*, strftime(tpep_pickup_datetime, '%Y-%m') AS month
    FROM generate_series(1, 5) AS runs(run_number)
    JOIN trips ON file_month = '2023-01'
        OR (file_month = '2023-02' AND run_number >= 2)
        OR (file_month = '2023-03' AND run_number >= 3)
    WHERE run_number < 4 OR strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM '2023-01'
), outputs AS (
    SELECT run_number, 'joins' AS output_name, total_amount AS value
    FROM states JOIN lookup ON pulocationid = zone_id
    UNION ALL
    SELECT run_number, 'scaling', sum(total_amount::DECIMAL(18, 2))::DOUBLE
    FROM states GROUP BY run_number, pulocationid, payment_type
    UNION ALL
    SELECT run_number, 'skew', sum(tip_amount::DECIMAL(18, 2))::DOUBLE / count(tip_amount)
    FROM states GROUP BY run_number, payment_type
    UNION ALL
    SELECT run_number, 'memory', sum(fare_amount::DECIMAL(18, 2)) OVER (
        PARTITION BY run_number, pulocationid ORDER BY tpep_pickup_datetime NULLS FIRST
    )
    FROM states
)
SELECT '2023010' || run_number AS run_date, output_name, count(*) AS row_count,
    fsum(value) AS column_total
FROM outputs
GROUP BY ALL
