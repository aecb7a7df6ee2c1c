SELECT
    CASE WHEN prediction < 0 THEN -1 WHEN prediction >= 1 THEN 10
        ELSE floor(10 * prediction)::INT END AS band,
    count(*) AS row_count,
    avg(prediction) AS mean_prediction,
    avg(demand) AS mean_demand,
    avg((prediction - demand) ** 2) AS mse,
    avg((least(greatest(prediction, 0), 1) - demand) ** 2) AS clipped_mse
FROM $held_out
GROUP BY band
