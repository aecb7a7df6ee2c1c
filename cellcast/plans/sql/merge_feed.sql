WITH current AS $current_versions,
merged AS (
    SELECT *, 'kept' AS origin FROM $observations
    WHERE split = 'train' AND row_id NOT IN (SELECT row_id FROM current)
    UNION ALL
    SELECT *, if(row_id IN (SELECT row_id FROM traffic_train), 'updated', 'inserted') FROM current
)
SELECT
    row_id, geohash, day_no, clock, demand, road_type, lanes, large_vehicles, landmarks,
    temperature, weather, origin
FROM merged
