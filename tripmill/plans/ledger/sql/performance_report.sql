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
), points AS (
    SELECT deployment_id, line_no, fields[1] AS run_id, fields[2] AS job_type,
        try_cast(regexp_extract(fields[1], '[0-9]+$') AS BIGINT) AS run_number,
        numbers[4] AS duration_seconds
    FROM lines
    WHERE len(fields) = 5
        AND fields[2] IN ('job_a_joins', 'job_b_scaling', 'job_c_skew', 'job_d_memory')
)
SELECT deployment_id, job_type,
    row_number() OVER (
        PARTITION BY deployment_id, job_type ORDER BY run_number NULLS LAST, line_no
    ) AS point_no,
    run_id, run_number, duration_seconds
FROM points
