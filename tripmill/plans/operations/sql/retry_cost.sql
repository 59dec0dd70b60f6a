WITH tries AS (
    SELECT DISTINCT deployment_id, run_id, task_id[11:] AS job_type, try_number,
        CASE WHEN json_type(try_cast(return_value AS JSON), '$.name') = 'VARCHAR'
            THEN nullif(split_part(try_cast(return_value AS JSON) ->> '$.name', '/', -1), '')
        END AS batch_id
    FROM task_results
    WHERE task_id[:10] = 'run_spark_'
        AND task_id[11:] IN ('job_a_joins', 'job_b_scaling', 'job_c_skew', 'job_d_memory')
), priced AS (
    SELECT tries.*, coalesce(runtime_info.approximate_usage.milli_dcu_seconds, 0) AS millis,
        try_number = max(try_number) OVER (
            PARTITION BY tries.deployment_id, run_id, tries.job_type
        ) AS is_last
    FROM tries LEFT JOIN batch_usage USING (batch_id)
)
SELECT deployment_id, job_type, count(DISTINCT run_id) AS run_count,
    count(DISTINCT run_id) FILTER (NOT is_last) AS retried_runs, count(*) AS try_count,
    sum(millis) FILTER (is_last) / 1000 AS last_try_seconds,
    sum(if(is_last, 0, millis)) / 1000 AS earlier_try_seconds,
    sum(if(is_last, 0, millis)) / nullif(sum(millis), 0) AS unlogged_share
FROM priced
GROUP BY ALL
