WITH lookup AS (
    SELECT *,
        CASE WHEN regexp_full_match(locationid, ' *[+-]?[0-9]+ *')
            THEN try_cast(locationid AS BIGINT) END AS zone_id
    FROM zone_lookup
), per_zone AS (
    SELECT pulocationid, count(*) AS trips,
        sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue,
        sum(fare_amount::DECIMAL(18, 2))::DOUBLE AS closing_fare
    FROM trips
    GROUP BY ALL
)
SELECT pulocationid,
    trips * (SELECT count(*) FROM lookup WHERE zone_id = pulocationid) AS joined_rows,
    trips AS counted_trips, trips AS running_rows, total_revenue, closing_fare,
    (SELECT count(*) FROM lookup WHERE zone_id = pulocationid) = 1 AS counts_agree
FROM per_zone
