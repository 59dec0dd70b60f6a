WITH expected AS (
    SELECT deployment_id, run_id, run_state,
        unnest(['job_a_joins', 'job_b_scaling', 'job_c_skew', 'job_d_memory']) AS job_type
    FROM daily_runs
    WHERE run_state = 'success'
)
SELECT deployment_id, run_id, job_type,
    CASE WHEN count(run_state) = 0 THEN 'unexpected'
        WHEN count(line_no) = 0 THEN 'missing'
        WHEN count(line_no) > 1 THEN 'several' END AS finding,
    count(line_no) AS line_count, count(DISTINCT batch_id) AS batch_count
FROM expected FULL JOIN performance_log USING (deployment_id, run_id, job_type)
GROUP BY ALL
HAVING finding IS NOT NULL
