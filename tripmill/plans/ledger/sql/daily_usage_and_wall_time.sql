SELECT create_time::DATE AS usage_date, job_type, count(*) AS batch_count,
    count(DISTINCT deployment_id) AS deployment_count, sum(usage) / 1000 AS dcu_seconds,
    coalesce(sum(usage) FILTER (batch_state IN ('FAILED', 'CANCELLED')), 0)
        / nullif(sum(usage), 0) AS wasted_share,
    median((epoch_us(end_time) - epoch_us(create_time)) / 1000000)
        FILTER (batch_state = 'SUCCEEDED' AND end_time >= create_time) AS median_wall_seconds
FROM (
    SELECT *, coalesce(runtime_info.approximate_usage.milli_dcu_seconds, 0) AS usage
    FROM batch_usage
)
GROUP BY ALL
