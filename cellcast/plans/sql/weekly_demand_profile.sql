SELECT
    day_of_week,
    time_bin,
    count(*) AS row_count,
    count(DISTINCT geohash) AS cells,
    avg(demand) AS mean_demand,
    quantile_cont(demand, 0.5) AS median_demand,
    quantile_cont(demand, 0.95) AS p95_demand
FROM $labelled
WHERE slot IS NOT NULL
GROUP BY day_of_week, time_bin
