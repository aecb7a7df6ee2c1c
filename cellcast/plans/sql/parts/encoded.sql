-- All features of the rows of both splits and of the feed.
WITH pairs AS $pair_codes,
known AS $labelled,
sizes AS (
    SELECT max(road_type_le) + 1 AS roads, max(weather_le) + 1 AS weathers, count(*)::INT AS seen
    FROM pairs
),
coded AS (
    SELECT
        o.*,
        coalesce(r.road_type_le, (SELECT roads FROM sizes)) AS road_type_le,
        coalesce(w.weather_le, (SELECT weathers FROM sizes)) AS weather_le,
        (SELECT c FROM $constants c) AS fitted,
        (SELECT s FROM sizes s) AS size
    FROM $parsed o
    LEFT JOIN (SELECT DISTINCT road_type_raw, road_type_le FROM pairs) r USING (road_type_raw)
    LEFT JOIN (SELECT DISTINCT weather_raw, weather_le FROM pairs) w USING (weather_raw)
),
cells AS (
    SELECT geohash, avg(demand) AS mean, stddev_samp(demand) AS std, count(*) AS n
    FROM known GROUP BY geohash
),
cell_hours AS (SELECT geohash, hour, avg(demand) AS mean FROM known GROUP BY geohash, hour)
SELECT
    split, delivery_id, row_id, day_no, demand, road_type, lanes,
    large_vehicles_flag AS large_vehicles,
    landmarks_flag AS landmarks,
    coalesce(degrees, fitted.temperature_median) AS temperature,
    weather, latitude, longitude,
    length(geohash)::INT AS geohash_precision,
    hour, minute, second, time_minutes, day_of_week,
    round(sin(2 * pi() * hour / 24), 12) + 0.0 AS hour_sin,
    round(cos(2 * pi() * hour / 24), 12) + 0.0 AS hour_cos,
    round(sin(2 * pi() * minute / 60), 12) + 0.0 AS minute_sin,
    round(cos(2 * pi() * minute / 60), 12) + 0.0 AS minute_cos,
    round(sin(2 * pi() * time_minutes / 1440), 12) + 0.0 AS time_minutes_sin,
    round(cos(2 * pi() * time_minutes / 1440), 12) + 0.0 AS time_minutes_cos,
    round(sin(2 * pi() * day_of_week / 7), 12) + 0.0 AS day_of_week_sin,
    round(cos(2 * pi() * day_of_week / 7), 12) + 0.0 AS day_of_week_cos,
    round(sin(2 * pi() * day_no / nullif(fitted.day_period, 0)), 12) + 0.0 AS day_sin,
    round(cos(2 * pi() * day_no / nullif(fitted.day_period, 0)), 12) + 0.0 AS day_cos,
    road_type_le, weather_le,
    [(code = road_type_le)::INT FOR code IN range(size.roads)] AS road_type_onehot,
    [(code = weather_le)::INT FOR code IN range(size.weathers)] AS weather_onehot,
    coalesce(cells.mean, fitted.global_mean) AS geohash_demand_mean,
    coalesce(cells.std, fitted.global_std) AS geohash_demand_std,
    coalesce(cells.n, 0) AS geohash_count,
    coalesce(pairs.road_weather_le, size.seen) AS road_weather_le,
    coalesce(cell_hours.mean, fitted.global_mean) AS geo_hour_demand_mean
FROM coded
LEFT JOIN pairs USING (road_type_le, weather_le)
LEFT JOIN $boxes USING (box)
LEFT JOIN cells USING (geohash)
LEFT JOIN cell_hours USING (geohash, hour)
