SELECT split, row_id, mean_3d, mean_7d
FROM $observations
LEFT JOIN $slot_history USING (geohash, slot)
