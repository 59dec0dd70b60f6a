WITH lookup AS (
    SELECT *,
        CASE WHEN regexp_full_match(locationid, ' *[+-]?[0-9]+ *')
            THEN try_cast(locationid AS BIGINT) END AS zone_id
    FROM zone_lookup
)
SELECT trips.*, borough AS pickupborough, zone_id IS NOT NULL AS matched
FROM trips LEFT JOIN lookup ON pulocationid = zone_id
