WITH lookup AS (
    SELECT *,
        CASE WHEN regexp_full_match(locationid, ' *[+-]?[0-9]+ *')
            THEN try_cast(locationid AS BIGINT) END AS zone_id
    FROM zone_lookup
)
SELECT *,
    CASE WHEN locationid IS NULL OR regexp_full_match(locationid, ' *') THEN 'missing_id'
        WHEN zone_id IS NULL THEN 'bad_id'
        WHEN count(DISTINCT [borough, zone, service_zone]) OVER same_id > 1 THEN 'conflicting'
        WHEN count(*) OVER same_id > 1 THEN 'repeated'
        ELSE 'ok' END AS verdict
FROM lookup
WINDOW same_id AS (PARTITION BY zone_id)
