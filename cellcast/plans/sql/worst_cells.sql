WITH cells AS (
    SELECT geohash, count(*) AS row_count, sum((prediction - demand) ** 2) AS squared_error
    FROM $held_out GROUP BY geohash
)
SELECT
    geohash,
    row_number() OVER (ORDER BY squared_error DESC, geohash)::INT AS pos,
    row_count,
    squared_error,
    squared_error / (SELECT nullif(sum(squared_error), 0) FROM cells) AS error_share
FROM cells
WHERE geohash IS NOT NULL
QUALIFY pos <= 100
