WITH latest AS (
    SELECT * FROM performance_log
    QUALIFY line_no = max(line_no) OVER (PARTITION BY deployment_id, run_id, job_type, batch_id)
), service AS (
    SELECT batch_id, runtime_info.approximate_usage.milli_dcu_seconds / 1000 AS seconds,
        runtime_info.usage_metrics.total_dcu_hours AS hours
    FROM batch_usage
)
SELECT deployment_id, run_id, job_type, batch_id, line_no,
    CASE WHEN seconds > 0 THEN seconds ELSE duration_seconds END AS duration_seconds,
    CASE WHEN hours > 0 THEN hours ELSE total_dcu_hours END AS total_dcu_hours,
    coalesce(seconds > 0 OR hours > 0, false) AS refreshed
FROM latest LEFT JOIN service USING (batch_id)
