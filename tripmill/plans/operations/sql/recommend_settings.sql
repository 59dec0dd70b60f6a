WITH tries AS (
    SELECT DISTINCT deployment_id, run_id, task_id[11:] AS job_type, try_number,
        CASE WHEN json_type(try_cast(return_value AS JSON), '$.name') = 'VARCHAR'
            THEN nullif(split_part(try_cast(return_value AS JSON) ->> '$.name', '/', -1), '')
        END AS batch_id
    FROM task_results
    WHERE task_id[:10] = 'run_spark_'
        AND task_id[11:] IN ('job_a_joins', 'job_b_scaling', 'job_c_skew', 'job_d_memory')
), entries AS (
    SELECT batch_id, generate_subscripts(settings, 1) AS place, unnest(settings) AS entry
    FROM batch_usage
), in_force AS (
    SELECT batch_id, entry.setting AS setting, arg_max(entry.chosen, place) AS chosen
    FROM entries
    WHERE entry.setting IS NOT NULL AND entry.chosen IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT tries.job_type, rpad('1', length(input_rows::TEXT)::INT, '0')::BIGINT AS min_input_rows,
        setting, chosen, count(*) FILTER (batch_state = 'SUCCEEDED') AS successes,
        sum(runtime_info.approximate_usage.milli_dcu_seconds) AS millis,
        sum(input_rows) FILTER (batch_state = 'SUCCEEDED') AS rows_done
    FROM tries
    JOIN daily_runs USING (deployment_id, run_id)
    JOIN batch_usage USING (batch_id)
    JOIN in_force USING (batch_id)
    WHERE input_rows > 0 AND batch_state IN ('SUCCEEDED', 'FAILED')
        AND runtime_info.approximate_usage.milli_dcu_seconds > 0
    GROUP BY ALL
)
SELECT job_type, min_input_rows, setting, chosen, successes, 1000 * millis / rows_done AS cost,
    count(*) OVER situation AS candidates,
    1 - cost / (1000 * sum(millis) OVER situation / sum(rows_done) OVER situation) AS saving,
    successes < 5 AS thin_evidence
FROM candidates
WINDOW situation AS (PARTITION BY job_type, min_input_rows, setting)
QUALIFY row_number() OVER (situation ORDER BY thin_evidence, cost NULLS LAST, chosen) = 1
