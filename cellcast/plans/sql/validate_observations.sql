WITH o AS $observations,
answers AS (SELECT unnest(['true', 'false', 'yes', 'no', 'allowed', 'not allowed', '1', '0']))
SELECT split, row_id, 'bad_geohash' AS issue, geohash AS raw_value FROM o WHERE box IS NULL
UNION ALL SELECT split, row_id, 'bad_clock', clock FROM o WHERE hour IS NULL
UNION ALL SELECT split, row_id, 'bad_temperature', temperature FROM o WHERE degrees IS NULL
UNION ALL SELECT split, row_id, 'bad_large_vehicles', large_vehicles FROM o
    WHERE coalesce(large_vehicles_answer, '') NOT IN (FROM answers)
UNION ALL SELECT split, row_id, 'bad_landmarks', landmarks FROM o
    WHERE coalesce(landmarks_answer, '') NOT IN (FROM answers)
UNION ALL SELECT split, row_id, 'no_day', NULL FROM o WHERE day_no IS NULL
UNION ALL SELECT split, row_id, 'no_road_type', NULL FROM o WHERE road_type IS NULL
UNION ALL SELECT split, row_id, 'no_weather', NULL FROM o WHERE weather IS NULL
UNION ALL SELECT split, row_id, 'no_label', NULL FROM o WHERE split = 'train' AND demand IS NULL
