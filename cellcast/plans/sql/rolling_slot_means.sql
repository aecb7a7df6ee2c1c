SELECT split, row_id, slot_mean_3d, slot_mean_7d
FROM $observations
LEFT JOIN $slot_history USING (geohash, slot)
