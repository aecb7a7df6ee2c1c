SELECT split, row_id, hour, minute, second, time_minutes, time_bin FROM $observations
