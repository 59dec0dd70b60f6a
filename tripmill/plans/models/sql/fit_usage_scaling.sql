WITH latest AS (
    SELECT * FROM performance_log
    QUALIFY line_no = max(line_no) OVER (PARTITION BY deployment_id, run_id, job_type, batch_id)
), kept AS (
    SELECT * FROM latest JOIN daily_runs USING (deployment_id, run_id)
    WHERE duration_seconds > 0 AND input_rows > 0 AND tuned IS NOT NULL
), fits AS (
    SELECT job_type, tuned, count(*) AS batch_count,
        count(DISTINCT input_rows) > 1 AND count(DISTINCT duration_seconds) > 1 AS varies,
        regr_intercept(ln(duration_seconds), ln(input_rows / 1e6)) AS intercept,
        regr_slope(ln(duration_seconds), ln(input_rows / 1e6)) AS slope,
        regr_r2(ln(duration_seconds), ln(input_rows / 1e6)) AS r2
    FROM kept
    GROUP BY ALL
)
SELECT job_type, tuned, batch_count, CASE WHEN varies THEN exp(intercept) END AS seconds_at_million,
    CASE WHEN varies THEN slope END AS growth_exponent, CASE WHEN varies THEN r2 END AS r_squared
FROM fits
WHERE batch_count >= 10
