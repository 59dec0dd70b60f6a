WITH scoped AS (
    SELECT unnest([file_month, 'all']) AS scope_name, pulocationid, payment_type FROM trips
), counts AS (
    SELECT scope_name, 'pulocationid' AS key_name, count(*) AS n
    FROM scoped GROUP BY scope_name, pulocationid
    UNION ALL
    SELECT scope_name, 'payment_type', count(*) FROM scoped GROUP BY scope_name, payment_type
    UNION ALL
    SELECT scope_name, 'pulocationid,payment_type', count(*)
    FROM scoped GROUP BY scope_name, pulocationid, payment_type
)
SELECT scope_name, key_name, count(*) AS distinct_keys, sum(n)::BIGINT AS row_count,
    max(n) AS max_rows, median(n) AS median_rows, max(n) / median(n) AS max_over_median,
    max(n) / sum(n) AS top_share
FROM counts
GROUP BY ALL
