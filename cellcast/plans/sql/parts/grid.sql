-- The grid cells that have labelled training rows, with their demand and their box.
SELECT cells.*, latitude, longitude, lat_err, lon_err
FROM (
    SELECT grid_cell, count(*) AS row_count, avg(demand) AS mean_demand
    FROM $labelled GROUP BY grid_cell
) cells
JOIN $boxes ON box = grid_cell
