WITH labelled_errors AS (
    SELECT
        demand,
        prediction,
        unnest(['time_bin', 'day_of_week', 'road_type', 'weather']) AS dimension,
        unnest([time_bin, coalesce(day_of_week::VARCHAR, 'nan'), road_type_raw, weather_raw])
            AS value
    FROM $held_out
)
SELECT
    dimension,
    value,
    count(*) AS row_count,
    avg(demand) AS mean_demand,
    avg(prediction) AS mean_prediction,
    avg(abs(prediction - demand)) AS mae,
    sqrt(avg((prediction - demand) ** 2)) AS rmse
FROM labelled_errors
GROUP BY dimension, value
