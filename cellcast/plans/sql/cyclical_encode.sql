SELECT split, row_id, day_of_week, COLUMNS('_(sin|cos)\z') FROM $build_features
