WITH batches AS (
    SELECT create_time, end_time FROM batch_usage WHERE end_time IS NULL OR end_time > create_time
), events AS (
    SELECT create_time AS moment, 1 AS change FROM batches
    UNION ALL
    SELECT end_time, -1 FROM batches WHERE end_time IS NOT NULL
), with_midnights AS (
    SELECT * FROM events
    UNION ALL
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY)), 0
    FROM events
), levels AS (
    SELECT *, sum(change) OVER (ORDER BY moment) AS running FROM with_midnights
)
SELECT moment::DATE AS usage_date, count(*) FILTER (change > 0) AS started,
    count(*) FILTER (change < 0) AS ended, max(running)::BIGINT AS peak_batches,
    first(moment ORDER BY running DESC, moment) AS peak_time
FROM levels
GROUP BY ALL
