WITH RECURSIVE cells AS $grid,
hot AS (
    SELECT grid_cell, mean_demand FROM cells
    WHERE mean_demand > (SELECT greatest(avg(mean_demand), min(mean_demand)) FROM cells)
),
links AS MATERIALIZED (SELECT * FROM $touching WHERE neighbour IN (SELECT grid_cell FROM hot)),
reached (origin, grid_cell) AS (
    SELECT grid_cell, grid_cell FROM hot
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (grid_cell)
)
SELECT
    grid_cell,
    mean_demand,
    region,
    count(*) OVER (PARTITION BY region) AS region_cells,
    avg(mean_demand) OVER (PARTITION BY region) AS region_demand
FROM hot
JOIN (SELECT grid_cell, min(origin) AS region FROM reached GROUP BY grid_cell) USING (grid_cell)
