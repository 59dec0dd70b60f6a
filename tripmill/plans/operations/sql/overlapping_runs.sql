SELECT run.deployment_id, run.run_id, run.started_at, earlier.run_id AS overlapped_run_id,
    CASE WHEN run.ended_at < run.started_at THEN 0
        ELSE epoch_us(least(run.ended_at, earlier.ended_at) - run.started_at) / 1e6
    END AS overlap_seconds
FROM daily_runs AS run
JOIN daily_runs AS earlier
    ON earlier.deployment_id = run.deployment_id
    AND (earlier.started_at < run.started_at
        OR earlier.started_at = run.started_at AND earlier.run_id < run.run_id)
    AND (earlier.ended_at IS NULL OR earlier.ended_at > run.started_at)
QUALIFY row_number() OVER (
    PARTITION BY run.deployment_id, run.run_id
    ORDER BY earlier.ended_at DESC NULLS FIRST, earlier.run_id DESC
) = 1
