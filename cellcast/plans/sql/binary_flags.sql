SELECT split, row_id, large_vehicles_flag AS large_vehicles, landmarks_flag AS landmarks
FROM $observations
