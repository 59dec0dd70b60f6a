WITH tries AS (
    SELECT DISTINCT deployment_id, run_id, task_id[11:] AS job_type, try_number,
        CASE WHEN json_type(try_cast(return_value AS JSON), '$.name') = 'VARCHAR'
            THEN nullif(split_part(try_cast(return_value AS JSON) ->> '$.name', '/', -1), '')
        END AS batch_id
    FROM task_results
    WHERE task_id[:10] = 'run_spark_'
        AND task_id[11:] IN ('job_a_joins', 'job_b_scaling', 'job_c_skew', 'job_d_memory')
), last_tries AS (
    SELECT * FROM tries
    QUALIFY try_number = max(try_number) OVER (PARTITION BY deployment_id, run_id, job_type)
), finished AS (
    SELECT last_tries.deployment_id, run_id, last_tries.job_type, epoch_us(end_time) AS ended
    FROM last_tries JOIN batch_usage USING (batch_id)
    WHERE batch_state = 'SUCCEEDED' AND end_time IS NOT NULL
), leads AS (
    SELECT deployment_id, run_id, own.job_type, greatest(min(own.ended - other.ended), 0) AS micros
    FROM finished AS own JOIN finished AS other USING (deployment_id, run_id)
    WHERE own.job_type <> other.job_type
    GROUP BY ALL
    HAVING count(*) = 3
)
SELECT deployment_id, job_type, count(*) AS run_count, count(*) FILTER (micros > 0) AS runs_held_up,
    sum(micros) / 1000000 AS seconds_held_up
FROM leads
GROUP BY ALL
