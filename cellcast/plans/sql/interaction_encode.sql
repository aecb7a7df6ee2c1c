SELECT split, row_id, road_weather_interaction, road_weather_le
FROM $observations
JOIN $pair_codes USING (road_type_raw, weather_raw)
