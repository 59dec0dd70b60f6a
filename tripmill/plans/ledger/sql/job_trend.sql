WITH latest AS (
    SELECT * FROM performance_log
    QUALIFY line_no = max(line_no) OVER (PARTITION BY deployment_id, run_id, job_type, batch_id)
), run_keys AS (
    SELECT DISTINCT deployment_id, run_id,
        try_cast(
            regexp_extract(run_id, '__(\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+))$', 1) AS TIMESTAMPTZ
        ) AS instant,
        try_cast(regexp_extract(run_id, '[0-9]+$') AS HUGEINT) AS trailing_number
    FROM performance_log
), runs AS (
    SELECT deployment_id, run_id,
        row_number() OVER (
            PARTITION BY deployment_id
            ORDER BY instant NULLS LAST,
                CASE WHEN instant IS NULL THEN trailing_number END NULLS LAST,
                run_id
        ) AS run_number
    FROM run_keys
), per_run AS (
    SELECT deployment_id, job_type, run_id, run_number,
        sum(duration_seconds::DECIMAL(18, 3)) AS seconds
    FROM latest JOIN runs USING (deployment_id, run_id)
    GROUP BY ALL
)
SELECT deployment_id, job_type, run_id, run_number, seconds::DOUBLE AS duration_seconds,
    (first_value(seconds) OVER by_run)::DOUBLE AS baseline_seconds,
    (seconds - lag(seconds) OVER by_run)::DOUBLE AS delta_seconds
FROM per_run
WINDOW by_run AS (PARTITION BY deployment_id, job_type ORDER BY run_number)
