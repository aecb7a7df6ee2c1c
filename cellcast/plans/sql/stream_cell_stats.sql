SELECT
    geohash,
    avg(demand) AS geohash_demand_mean,
    stddev_samp(demand) AS geohash_demand_std,
    count(*) AS geohash_count
FROM $current_versions
WHERE geohash IS NOT NULL AND demand IS NOT NULL
GROUP BY geohash
