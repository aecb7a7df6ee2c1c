SELECT
    delivery_id, row_id, latitude, longitude, time_minutes, large_vehicles, landmarks, temperature,
    geohash_demand_mean, geohash_demand_std, geohash_count, geo_hour_demand_mean
FROM $encoded
WHERE split = 'feed'
