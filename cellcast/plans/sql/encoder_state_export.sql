WITH pairs AS $pair_codes,
fitted AS $constants,
cells AS (SELECT * FROM $labelled WHERE geohash IS NOT NULL),
listing (lookup, item, hour, value) AS (
    SELECT 'geo_hour_demand_mean', geohash, hour, avg(demand) FROM cells GROUP BY geohash, hour
    UNION SELECT 'geohash_demand_mean', geohash, -1, avg(demand) FROM cells GROUP BY geohash
    UNION SELECT 'geohash_demand_std', geohash, -1, stddev_samp(demand) FROM cells GROUP BY geohash
    UNION SELECT 'geohash_count', geohash, -1, count(*) FROM cells GROUP BY geohash
    UNION SELECT 'road_type_le', road_type_raw, -1, road_type_le FROM pairs
    UNION SELECT 'weather_le', weather_raw, -1, weather_le FROM pairs
    UNION SELECT 'road_weather_le', road_weather_interaction, -1, road_weather_le FROM pairs
    UNION SELECT 'global_mean', '', -1, global_mean FROM fitted
    UNION SELECT 'global_std', '', -1, global_std FROM fitted
    UNION SELECT 'temperature_median', '', -1, temperature_median FROM fitted
    UNION SELECT 'day_period', '', -1, day_period FROM fitted
)
SELECT * FROM listing WHERE hour IS NOT NULL AND value IS NOT NULL
