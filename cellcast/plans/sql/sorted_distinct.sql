SELECT
    column_name,
    value,
    row_number() OVER (PARTITION BY column_name ORDER BY value) AS pos,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows
FROM $observations
UNPIVOT (value FOR column_name IN (geohash, road_type, weather, large_vehicles, landmarks))
GROUP BY column_name, value
