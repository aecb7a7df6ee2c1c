-- For each cell and slot of either split, what the slots of the week before it say.
SELECT
    o.geohash,
    o.slot,
    max(slot_demand) FILTER (s.slot = o.slot - 1) AS lag_1,
    max(slot_demand) FILTER (s.slot = o.slot - 2) AS lag_2,
    max(slot_demand) FILTER (s.slot = o.slot - 3) AS lag_3,
    avg(slot_demand) FILTER (s.slot >= o.slot - 288) AS mean_3d,
    avg(slot_demand) AS mean_7d,
    avg(slot_demand) FILTER (o.slot - s.slot IN (96, 192, 288)) AS slot_mean_3d,
    avg(slot_demand) FILTER ((o.slot - s.slot) % 96 = 0) AS slot_mean_7d
FROM (SELECT DISTINCT geohash, slot FROM $observations) o
JOIN $slots s ON s.geohash = o.geohash AND s.slot BETWEEN o.slot - 672 AND o.slot - 1
GROUP BY o.geohash, o.slot
