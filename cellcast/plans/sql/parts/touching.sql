-- The ordered pairs of grid cells whose boxes touch.
WITH cells AS $grid
SELECT a.grid_cell, b.grid_cell AS neighbour, b.mean_demand AS neighbour_demand
FROM cells a
JOIN cells b ON b.latitude BETWEEN a.latitude - 3 * a.lat_err AND a.latitude + 3 * a.lat_err
WHERE a.grid_cell <> b.grid_cell
    AND least(abs(a.longitude - b.longitude), 360 - abs(a.longitude - b.longitude)) < 3 * a.lon_err
