SELECT
    level,
    if(level IN ('pair', 'road_type'), road_type_raw, '*') AS road_type,
    if(level IN ('pair', 'weather'), weather_raw, '*') AS weather,
    count(*) AS row_count,
    avg(demand) AS mean_demand,
    stddev_samp(demand) AS std_demand
FROM (SELECT *, unnest(['pair', 'road_type', 'weather', 'all']) AS level FROM $labelled)
GROUP BY ALL
