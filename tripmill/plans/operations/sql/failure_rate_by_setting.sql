WITH entries AS (
    SELECT batch_id, generate_subscripts(settings, 1) AS place, unnest(settings) AS entry
    FROM batch_usage
), in_force AS (
    SELECT batch_id, entry.setting AS setting, arg_max(entry.chosen, place) AS chosen
    FROM entries
    WHERE entry.setting IS NOT NULL AND entry.chosen IS NOT NULL
    GROUP BY ALL
), finished AS (
    SELECT *, batch_state = 'FAILED' AS failed FROM batch_usage
    WHERE batch_state IN ('SUCCEEDED', 'FAILED')
)
SELECT job_type, setting, chosen, count(*) AS batch_count, count(*) FILTER (failed) AS failures,
    count(*) FILTER (failed AND state_message ILIKE '%out of memory%') AS memory_failures,
    count(*) FILTER (failed) / count(*) AS failure_rate,
    coalesce(sum(runtime_info.approximate_usage.milli_dcu_seconds) FILTER (failed), 0) / 1000
        AS lost_seconds
FROM finished JOIN in_force USING (batch_id)
GROUP BY ALL
