WITH tries AS (
    SELECT DISTINCT deployment_id, run_id, task_id[11:] AS job_type, try_number,
        CASE WHEN json_type(try_cast(return_value AS JSON), '$.name') = 'VARCHAR'
            THEN split_part(try_cast(return_value AS JSON) ->> '$.name', '/', -1) END AS batch_id
    FROM task_results
    WHERE task_id[:10] = 'run_spark_'
        AND task_id[11:] IN ('job_a_joins', 'job_b_scaling', 'job_c_skew', 'job_d_memory')
), last_tries AS (
    SELECT * FROM tries
    QUALIFY try_number = max(try_number) OVER (PARTITION BY deployment_id, run_id, job_type)
)
SELECT last_tries.deployment_id, run_id, last_tries.job_type, batch_id,
    coalesce(runtime_info.approximate_usage.milli_dcu_seconds / 1000, 0) AS duration_seconds,
    coalesce(runtime_info.usage_metrics.total_dcu_hours, 0) AS total_dcu_hours
FROM last_tries JOIN batch_usage USING (batch_id)
WHERE batch_id <> ''
