SELECT split, row_id, road_type_raw, weather_raw, road_type_le, weather_le
FROM $observations
JOIN $pair_codes USING (road_type_raw, weather_raw)
