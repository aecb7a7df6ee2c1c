WITH errors AS (
    SELECT geohash, abs(least(greatest(prediction, 0), 1) - demand) AS error FROM $held_out
),
cells AS (
    SELECT geohash, list(error ORDER BY error) AS own
    FROM errors GROUP BY geohash HAVING count(*) >= 9
),
pooled AS (
    SELECT
        row_id,
        demand AS prediction,
        if(own IS NULL, 'all', 'cell') AS pool,
        coalesce(len(own), (SELECT count(*) FROM errors)) AS pool_rows,
        coalesce(
            own[(9 * len(own) + 18) // 10],
            (SELECT list(error ORDER BY error)[(9 * count(*) + 18) // 10] FROM errors)
        ) AS margin
    FROM traffic_test
    JOIN $blend_to_submission USING (row_id)
    LEFT JOIN cells USING (geohash)
)
SELECT
    *,
    if(prediction - margin < 0, 0, prediction - margin) AS lower_bound,
    if(prediction + margin > 1, 1, prediction + margin) AS upper_bound
FROM pooled
