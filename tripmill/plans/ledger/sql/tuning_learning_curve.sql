WITH latest AS (
    SELECT * FROM performance_log
    QUALIFY line_no = max(line_no) OVER (PARTITION BY deployment_id, run_id, job_type, batch_id)
), runs AS (
    SELECT deployment_id, job_type, run_id, run_date, tuned, min(line_no) AS first_line,
        avg(ln(CASE WHEN duration_seconds > 0 AND input_rows > 0
            THEN duration_seconds / input_rows END)) AS log_cost
    FROM latest JOIN daily_runs USING (deployment_id, run_id)
    WHERE tuned IS NOT NULL
    GROUP BY ALL
), untuned AS (
    SELECT deployment_id, job_type, avg(log_cost) AS usual FROM runs WHERE NOT tuned GROUP BY ALL
), compared AS (
    SELECT job_type, log_cost - usual AS log_ratio,
        row_number() OVER (
            PARTITION BY deployment_id, job_type ORDER BY run_date, first_line
        ) AS tuned_run
    FROM runs JOIN untuned USING (deployment_id, job_type)
    WHERE tuned
)
SELECT job_type, tuned_run, count(*) AS deployment_count, exp(avg(log_ratio)) AS cost_ratio,
    exp(stddev_samp(log_ratio)) AS spread_factor
FROM compared
WHERE log_ratio IS NOT NULL
GROUP BY ALL
