WITH files AS (
    SELECT deployment_id, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM log_files
), numbered AS (
    SELECT deployment_id, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS text FROM files
), lines AS (
    SELECT *, string_split(text, ',') AS fields,
        [
            CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
            FOR field IN string_split(text, ',')
        ] AS numbers
    FROM numbered
    WHERE text <> ''
), verdicts AS (
    SELECT *,
        CASE WHEN text = 'run_id,job_type,batch_id,duration_seconds,total_dcu_hours' THEN 'header'
            WHEN len(fields) <> 5 OR list_contains(fields[:3], '') THEN 'bad_shape'
            WHEN numbers[4] IS NULL OR numbers[5] IS NULL THEN 'bad_number'
            WHEN row_number() OVER (PARTITION BY deployment_id, text ORDER BY line_no) > 1
                THEN 'repeated'
            ELSE 'ok' END AS verdict
    FROM lines
)
SELECT deployment_id, line_no, verdict, fields[1] AS run_id, fields[2] AS job_type,
    fields[3] AS batch_id, numbers[4] AS duration_seconds, numbers[5] AS total_dcu_hours
FROM verdicts
WHERE verdict IN ('ok', 'repeated')
UNION ALL BY NAME
SELECT deployment_id, line_no, verdict FROM verdicts WHERE verdict NOT IN ('ok', 'repeated')
