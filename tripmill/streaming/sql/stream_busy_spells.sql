WITH gaps AS (
    SELECT *, tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER (
        PARTITION BY pulocationid ORDER BY tpep_pickup_datetime
    ) AS gap
    FROM trips
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), spells AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (
        PARTITION BY pulocationid ORDER BY tpep_pickup_datetime
    ) AS spell_no
    FROM gaps
)
SELECT pulocationid, min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup, count(*) AS trip_count,
    sum(fare_amount::DECIMAL(18, 2))::DOUBLE AS total_fare
FROM spells
GROUP BY pulocationid, spell_no
