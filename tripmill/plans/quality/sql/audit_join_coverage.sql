WITH lookup AS (
    SELECT *,
        CASE WHEN regexp_full_match(locationid, ' *[+-]?[0-9]+ *')
            THEN try_cast(locationid AS BIGINT) END AS zone_id
    FROM zone_lookup
), counts AS (
    SELECT locationid, coalesce(trip_count, 0) AS trip_count,
        coalesce(lookup_rows, 0) AS lookup_rows
    FROM (SELECT pulocationid AS locationid, count(*) AS trip_count FROM trips GROUP BY 1)
    FULL JOIN (
        SELECT zone_id AS locationid, count(*) AS lookup_rows
        FROM lookup WHERE zone_id IS NOT NULL GROUP BY 1
    ) USING (locationid)
)
SELECT locationid,
    CASE WHEN trip_count = 0 THEN 'unused'
        WHEN lookup_rows = 0 THEN 'dropped'
        WHEN lookup_rows > 1 THEN 'multiplied' END AS finding,
    trip_count, lookup_rows, trip_count * (lookup_rows - 1) AS row_change
FROM counts
WHERE finding IS NOT NULL
