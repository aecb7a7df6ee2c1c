SELECT split, row_id, road_type_onehot, weather_onehot FROM $build_features
