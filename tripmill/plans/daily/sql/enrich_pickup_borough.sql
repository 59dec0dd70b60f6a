WITH lookup AS (
    SELECT *,
        CASE WHEN regexp_full_match(locationid, ' *[+-]?[0-9]+ *')
            THEN try_cast(locationid AS BIGINT) END AS zone_id
    FROM zone_lookup
)
SELECT trips.*, strftime(tpep_pickup_datetime, '%Y-%m') AS month, borough AS pickupborough
FROM trips JOIN lookup ON pulocationid = zone_id
