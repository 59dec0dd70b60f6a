WITH batches AS (
    SELECT deployment_id, job_type, batch_id, settings,
        runtime_info.approximate_usage.milli_dcu_seconds AS usage,
        lag(batch_id) OVER in_order AS previous_batch_id,
        lag(runtime_info.approximate_usage.milli_dcu_seconds) OVER in_order AS previous_usage
    FROM batch_usage
    WHERE batch_state = 'SUCCEEDED' AND job_type IS NOT NULL AND settings IS NOT NULL
    WINDOW in_order AS (PARTITION BY deployment_id, job_type ORDER BY create_time, batch_id)
), entries AS (
    SELECT batch_id, generate_subscripts(settings, 1) AS place, unnest(settings) AS entry
    FROM batches
), in_force AS (
    SELECT batch_id AS holder, entry.setting AS setting, arg_max(entry.chosen, place) AS chosen
    FROM entries
    WHERE entry.setting IS NOT NULL AND entry.chosen IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT deployment_id, job_type, batch_id, previous_batch_id, setting,
        max(chosen) FILTER (holder = previous_batch_id) AS old_value,
        max(chosen) FILTER (holder = batch_id) AS new_value,
        CASE WHEN usage > 0 AND previous_usage > 0 THEN usage / previous_usage END AS usage_ratio
    FROM (SELECT *, unnest([batch_id, previous_batch_id]) AS holder FROM batches)
    JOIN in_force USING (holder)
    WHERE previous_batch_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
