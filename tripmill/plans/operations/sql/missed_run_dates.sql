WITH runs AS (
    SELECT deployment_id, try_strptime(run_date, '%Y%m%d')::DATE AS day,
        bool_or(run_state = 'success') AS succeeded
    FROM daily_runs
    GROUP BY ALL
), calendar AS (
    SELECT deployment_id, max(day) AS last_day,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM runs
    GROUP BY deployment_id
), missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY deployment_id ORDER BY day)::INT AS stretch
    FROM calendar LEFT JOIN runs USING (deployment_id, day)
    WHERE succeeded IS NOT TRUE
)
SELECT deployment_id, min(day) AS first_missed, max(day) AS last_missed,
    count(*)::INT AS missed_days, count(succeeded)::INT AS attempted_days,
    bool_or(day = last_day) AS ongoing
FROM missed
GROUP BY deployment_id, stretch
