WITH known AS $grid,
wanted AS (
    SELECT box AS grid_cell, latitude, longitude FROM $boxes
    WHERE box IN (SELECT grid_cell FROM $observations WHERE split = 'test')
        AND box NOT IN (SELECT grid_cell FROM known)
),
distances AS (
    SELECT
        w.grid_cell,
        k.grid_cell AS nearest_cell,
        pow(sin(radians(k.latitude - w.latitude) / 2), 2)
            + cos(radians(w.latitude)) * cos(radians(k.latitude))
            * pow(sin(radians(k.longitude - w.longitude) / 2), 2) AS haversine,
        2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS distance_km,
        k.mean_demand
    FROM wanted w
    LEFT JOIN known k ON k.grid_cell <> w.grid_cell
    QUALIFY coalesce(distance_km <= min(distance_km) OVER (PARTITION BY w.grid_cell) + 1e-6, true)
)
SELECT * EXCLUDE (haversine)
FROM distances
QUALIFY row_number() OVER (PARTITION BY grid_cell ORDER BY nearest_cell) = 1
