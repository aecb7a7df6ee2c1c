SELECT
    split,
    row_id,
    demand AS label,
    [
        day_no, lanes, large_vehicles, landmarks, temperature, latitude, longitude,
        geohash_precision, hour, minute, second, time_minutes, day_of_week,
        hour_sin, hour_cos, minute_sin, minute_cos, time_minutes_sin, time_minutes_cos,
        day_of_week_sin, day_of_week_cos, day_sin, day_cos, road_type_le, weather_le
    ]
    || road_type_onehot::DOUBLE[]
    || weather_onehot::DOUBLE[]
    || [geohash_demand_mean, geohash_demand_std, geohash_count, road_weather_le]
    || [geo_hour_demand_mean] AS features
FROM $build_features
