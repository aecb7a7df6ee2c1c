SELECT split, row_id, geohash_demand_mean, geohash_demand_std, geohash_count FROM $build_features
