WITH pools AS (
    SELECT pool AS fold, geohash, hour, demand
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS pool FROM $labelled) offered
    WHERE pool <> offered.fold
),
whole AS (SELECT fold, avg(demand) AS mean, stddev_samp(demand) AS std FROM pools GROUP BY ALL),
cells AS (
    SELECT fold, geohash, avg(demand) AS mean, stddev_samp(demand) AS std, count(*) AS n
    FROM pools GROUP BY ALL
),
cell_hours AS (SELECT fold, geohash, hour, avg(demand) AS mean FROM pools GROUP BY ALL)
SELECT
    row_id,
    fold,
    coalesce(cells.mean, whole.mean) AS geohash_demand_mean,
    coalesce(cells.std, whole.std) AS geohash_demand_std,
    coalesce(cells.n, 0) AS geohash_count,
    coalesce(cell_hours.mean, whole.mean) AS geo_hour_demand_mean
FROM $observations
LEFT JOIN whole USING (fold)
LEFT JOIN cells USING (fold, geohash)
LEFT JOIN cell_hours USING (fold, geohash, hour)
WHERE split = 'train'
