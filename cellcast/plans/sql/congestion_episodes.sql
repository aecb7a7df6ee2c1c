WITH congested AS (
    SELECT
        *, lag(slot) OVER (PARTITION BY geohash ORDER BY slot) IS DISTINCT FROM slot - 1 AS starts
    FROM $slots
    WHERE slot_demand >= 0.7
)
SELECT
    geohash,
    min(slot) AS first_slot,
    max(slot) AS last_slot,
    count(*) AS slots,
    avg(slot_demand) AS mean_demand,
    max(slot_demand) AS peak_demand
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY geohash ORDER BY slot) AS run FROM congested)
GROUP BY geohash, run
HAVING count(*) >= 4
