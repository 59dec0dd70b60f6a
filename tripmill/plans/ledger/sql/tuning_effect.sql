WITH latest AS (
    SELECT * FROM performance_log
    QUALIFY line_no = max(line_no) OVER (PARTITION BY deployment_id, run_id, job_type, batch_id)
), kept AS (
    SELECT * FROM latest JOIN daily_runs USING (deployment_id, run_id)
    WHERE duration_seconds > 0 AND input_rows > 0 AND tuned IS NOT NULL
)
SELECT deployment_id, job_type,
    count(*) FILTER (NOT tuned) AS untuned_batches, count(*) FILTER (tuned) AS tuned_batches,
    1e6 * sum(duration_seconds) FILTER (NOT tuned)
        / sum(input_rows) FILTER (NOT tuned) AS untuned_cost,
    1e6 * sum(duration_seconds) FILTER (tuned) / sum(input_rows) FILTER (tuned) AS tuned_cost,
    tuned_cost / untuned_cost AS tuned_over_untuned
FROM kept
GROUP BY deployment_id, job_type
