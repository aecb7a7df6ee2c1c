-- The training rows, the test rows and the distinct deliveries, with their text fields parsed.
WITH raw AS (
    SELECT 'train' AS split, * FROM traffic_train
    UNION ALL BY NAME SELECT 'test' AS split, * FROM traffic_test
    UNION ALL BY NAME SELECT DISTINCT 'feed' AS split, * FROM traffic_feed
),
fields AS (
    SELECT
        * REPLACE (CASE WHEN NOT isnan(demand) THEN demand END AS demand),
        CASE WHEN regexp_full_match(clock, '[0-9]{1,2}(:[0-9]{1,2}){1,2}')
            THEN string_split(clock, ':')::INT[] END AS parts,
        CASE WHEN parts[1] < 24 AND parts[2] < 60 AND coalesce(parts[3], 0) < 60
            THEN parts END AS hms,
        CASE WHEN regexp_full_match(
                temperature, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
            THEN try_cast(temperature AS DOUBLE) END AS number,
        [
            regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g')
            FOR text IN [road_type, weather, large_vehicles, landmarks]
        ] AS stripped
    FROM raw
)
SELECT
    * EXCLUDE (parts, hms, number, stripped),
    CASE WHEN split = 'train' THEN (1 + (row_id % 5 + 5) % 5)::INT END AS fold,
    hms[1] AS hour,
    hms[2] AS minute,
    coalesce(hms[3], 0) AS second,
    hms[1] * 60 + hms[2] AS time_minutes,
    CASE
        WHEN hms[1] <= 5 THEN 'night'
        WHEN hms[1] <= 9 THEN 'morning_rush'
        WHEN hms[1] <= 12 THEN 'midday'
        WHEN hms[1] <= 17 THEN 'afternoon_rush'
        WHEN hms[1] <= 20 THEN 'evening'
        WHEN hms[1] <= 23 THEN 'late_night'
        ELSE 'nan'
    END AS time_bin,
    (day_no % 7 + 7) % 7 AS day_of_week,
    day_no::BIGINT * 96 + hms[1] * 4 + hms[2] // 15 AS slot,
    CASE WHEN regexp_full_match(lower(geohash), '[0-9b-hjkmnp-z]+') THEN lower(geohash) END AS box,
    CASE WHEN length(box) >= 6 THEN left(box, 6) END AS grid_cell,
    CASE WHEN isfinite(number) THEN number END AS degrees,
    coalesce(stripped[1], 'nan') AS road_type_raw,
    coalesce(stripped[2], 'nan') AS weather_raw,
    lower(stripped[3]) AS large_vehicles_answer,
    lower(stripped[4]) AS landmarks_answer,
    coalesce(large_vehicles_answer IN ('true', 'yes', 'allowed', '1'), false)::INT
        AS large_vehicles_flag,
    coalesce(landmarks_answer IN ('true', 'yes', 'allowed', '1'), false)::INT AS landmarks_flag
FROM fields
