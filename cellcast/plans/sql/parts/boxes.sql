-- The centre and half-sizes of every valid geohash and of the areas around it.
-- Each bit moves the centre up or down by half as much as the one before it on the same axis.
WITH names AS (
    SELECT DISTINCT unnest([box, left(box, 3), left(box, 4), left(box, 5), left(box, 6)]) AS box
    FROM $parsed
),
bits AS (
    SELECT
        box,
        i % 2 = 0 AS is_longitude,
        pow(0.5, i // 2 + 1) AS step,
        (strpos('0123456789bcdefghjkmnpqrstuvwxyz', box[i // 5 + 1]) - 1) >> (4 - i % 5) & 1 AS up
    FROM (SELECT box, unnest(range(5 * length(box))) AS i FROM names)
)
SELECT
    box,
    90 * sum((2 * up - 1) * step) FILTER (NOT is_longitude) AS latitude,
    180 * sum((2 * up - 1) * step) FILTER (is_longitude) AS longitude,
    90 * min(step) FILTER (NOT is_longitude) AS lat_err,
    180 * min(step) FILTER (is_longitude) AS lon_err
FROM bits
GROUP BY box
