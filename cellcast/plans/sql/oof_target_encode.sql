WITH pools AS (
    SELECT * FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS pool FROM $labelled) WHERE pool <> fold
),
whole AS (SELECT pool, avg(demand) AS mean FROM pools GROUP BY ALL),
roads AS (SELECT pool, road_type_raw, avg(demand) AS mean FROM pools GROUP BY ALL),
weathers AS (SELECT pool, weather_raw, avg(demand) AS mean FROM pools GROUP BY ALL)
SELECT
    split, row_id, fold,
    coalesce(roads.mean, whole.mean) AS road_type_te,
    coalesce(weathers.mean, whole.mean) AS weather_te
FROM (SELECT *, coalesce(fold, 0) AS pool FROM $observations)
LEFT JOIN whole USING (pool)
LEFT JOIN roads USING (pool, road_type_raw)
LEFT JOIN weathers USING (pool, weather_raw)
