SELECT
    delivery_id, row_id, temperature, day_sin, day_cos, road_type_le, weather_le, road_weather_le,
    road_type_onehot, weather_onehot,
    geohash_demand_mean, geohash_demand_std, geohash_count, geo_hour_demand_mean
FROM $encoded
WHERE split = 'feed'
