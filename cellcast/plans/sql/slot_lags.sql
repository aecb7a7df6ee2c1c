SELECT split, row_id, slot, lag_1, lag_2, lag_3
FROM $observations
LEFT JOIN $slot_history USING (geohash, slot)
