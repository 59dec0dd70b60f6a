WITH lookup AS (
    SELECT *,
        CASE WHEN regexp_full_match(locationid, ' *[+-]?[0-9]+ *')
            THEN try_cast(locationid AS BIGINT) END AS zone_id
    FROM zone_lookup
), listed AS (
    SELECT * FROM lookup
    WHERE zone_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zone_id ORDER BY borough NULLS LAST, zone NULLS LAST, service_zone NULLS LAST
    ) = 1
)
SELECT zone_id AS locationid, listed.borough, listed.zone, listed.service_zone,
    CASE WHEN zones.locationid IS NULL THEN 'inserted'
        WHEN zones.borough IS NOT DISTINCT FROM listed.borough
            AND zones.zone IS NOT DISTINCT FROM listed.zone
            AND zones.service_zone IS NOT DISTINCT FROM listed.service_zone THEN 'unchanged'
        ELSE 'updated' END AS merge_action
FROM listed LEFT JOIN zones ON zones.locationid = zone_id
UNION ALL
SELECT *, 'kept' FROM zones WHERE locationid NOT IN (SELECT zone_id FROM listed)
