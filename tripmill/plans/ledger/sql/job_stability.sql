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
    SELECT deployment_id, job_type, run_number,
        sum(duration_seconds::DECIMAL(18, 3))::DOUBLE AS seconds
    FROM latest JOIN runs USING (deployment_id, run_id)
    WHERE duration_seconds > 0
    GROUP BY ALL
), per_job AS (
    SELECT deployment_id, job_type, list(seconds ORDER BY run_number) AS series
    FROM per_run
    GROUP BY ALL
)
SELECT deployment_id, job_type, len(series) AS run_count, series[1] AS baseline_seconds,
    series[-1] / series[1] AS last_over_baseline, list_avg(series[2:]) AS mean_after,
    list_stddev_samp(series[2:]) AS spread_after
FROM per_job
