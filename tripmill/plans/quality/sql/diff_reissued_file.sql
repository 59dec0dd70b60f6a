WITH reissued AS (
    SELECT * FROM trips WHERE false
    UNION ALL BY NAME
    SELECT * EXCLUDE (booking_channel) FROM trips_reissued
), editions AS (
    SELECT *, 'old' AS edition FROM trips WHERE file_month IN (SELECT file_month FROM reissued)
    UNION ALL
    SELECT *, 'new' FROM reissued
)
SELECT * EXCLUDE (edition),
    count(*) FILTER (edition = 'old') AS old_copies, count(*) FILTER (edition = 'new') AS new_copies
FROM editions
GROUP BY ALL
HAVING old_copies <> new_copies
