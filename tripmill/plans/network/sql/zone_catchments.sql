WITH RECURSIVE routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trips
    FROM trips
    WHERE pulocationid <> dolocationid
    GROUP BY pulocationid, dolocationid
), mains AS (
    SELECT pulocationid AS locationid,
        first(dolocationid ORDER BY trips DESC, dolocationid) AS main_destination
    FROM routes
    GROUP BY pulocationid
), links AS (
    SELECT locationid AS here, main_destination AS there FROM mains
    UNION
    SELECT main_destination, locationid FROM mains
), reach AS (
    SELECT locationid, locationid AS here
    FROM (SELECT DISTINCT unnest([pulocationid, dolocationid]) AS locationid FROM routes)
    UNION
    SELECT locationid, there FROM reach JOIN links USING (here)
)
SELECT locationid, main_destination, min(here) AS catchment_id, count(*) AS catchment_size
FROM reach LEFT JOIN mains USING (locationid)
GROUP BY locationid, main_destination
