WITH series AS (
    SELECT geohash, slot, count(*) AS readings, avg(demand) AS slot_demand
    FROM $readings
    WHERE geohash IS NOT NULL AND slot IS NOT NULL
    GROUP BY geohash, slot
)
SELECT s.*, a.slot_demand AS lag_1, b.slot_demand AS lag_2, c.slot_demand AS lag_3
FROM series s
LEFT JOIN series a ON a.geohash = s.geohash AND a.slot = s.slot - 1
LEFT JOIN series b ON b.geohash = s.geohash AND b.slot = s.slot - 2
LEFT JOIN series c ON c.geohash = s.geohash AND c.slot = s.slot - 3
