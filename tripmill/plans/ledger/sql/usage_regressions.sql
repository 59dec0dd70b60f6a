WITH latest AS (
    SELECT * FROM performance_log
    QUALIFY line_no = max(line_no) OVER (PARTITION BY deployment_id, run_id, job_type, batch_id)
)
SELECT deployment_id, line_no, run_id, job_type, batch_id, duration_seconds,
    median(duration_seconds) OVER recent AS usual_seconds,
    duration_seconds / median(duration_seconds) OVER recent AS times_usual
FROM latest
WHERE duration_seconds > 0
WINDOW recent AS (
    PARTITION BY deployment_id, job_type ORDER BY line_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 5 AND duration_seconds > 2 * usual_seconds
