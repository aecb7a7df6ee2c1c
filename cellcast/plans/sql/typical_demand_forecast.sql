WITH cell_hours AS (
    SELECT geohash, hour, count(*) AS n, avg(demand) AS mean FROM $labelled GROUP BY geohash, hour
)
SELECT
    row_id, latitude, longitude, hour,
    coalesce(n, 0) AS history_rows,
    coalesce(mean, (SELECT global_mean FROM $constants)) AS geo_hour_demand_mean
FROM $observations
LEFT JOIN $boxes USING (box)
LEFT JOIN cell_hours USING (geohash, hour)
WHERE split = 'test'
