WITH texts AS (
    SELECT
        split, geohash, road_type_raw AS road_type, weather_raw AS weather,
        lanes::VARCHAR AS lanes, hour::VARCHAR AS hour, day_of_week::VARCHAR AS day_of_week
    FROM $observations
),
counts AS (
    SELECT feature, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR feature IN (geohash, road_type, weather, lanes, hour, day_of_week)
    )
    GROUP BY feature, value
)
SELECT
    feature,
    count(*) FILTER (a > 0 AND b > 0) AS shared_values,
    count(*) FILTER (b = 0) AS train_only_values,
    count(*) FILTER (a = 0) AS test_only_values,
    sum(abs(
        a / (SELECT nullif(count(*), 0) FROM traffic_train)
        - b / (SELECT nullif(count(*), 0) FROM traffic_test)
    )) / 2 AS distance
FROM unnest(['geohash', 'road_type', 'weather', 'lanes', 'hour', 'day_of_week']) names(feature)
LEFT JOIN counts USING (feature)
GROUP BY feature
