SELECT split, row_id, geo_hour_demand_mean FROM $build_features
