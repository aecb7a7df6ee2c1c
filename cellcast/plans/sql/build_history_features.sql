SELECT
    split, row_id, day_no, demand, latitude, longitude, time_minutes, slot,
    lag_1, lag_2, lag_3, mean_3d, mean_7d, slot_mean_3d, slot_mean_7d, road_type_te, weather_te
FROM $observations
JOIN $oof_target_encode USING (split, row_id)
LEFT JOIN $boxes USING (box)
LEFT JOIN $slot_history USING (geohash, slot)
