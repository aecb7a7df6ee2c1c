SELECT
    grid_cell,
    row_count,
    mean_demand,
    count(neighbour)::INT AS neighbours,
    avg(neighbour_demand) AS neighbour_mean
FROM $grid
LEFT JOIN $touching USING (grid_cell)
GROUP BY ALL
