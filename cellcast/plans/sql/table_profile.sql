WITH headers AS (
    SELECT 'train' AS split, column_name FROM (DESCRIBE traffic_train)
    UNION ALL SELECT 'test', column_name FROM (DESCRIBE traffic_test)
),
widths AS (
    SELECT scope, count(DISTINCT column_name)::INT AS column_count
    FROM (SELECT column_name, unnest([split, 'all']) AS scope FROM headers) GROUP BY scope
),
located AS (
    SELECT *, unnest([split, 'all']) AS scope FROM $observations LEFT JOIN $boxes USING (box)
)
SELECT
    scope AS split,
    count(row_id) AS row_count,
    column_count,
    min(latitude) AS min_latitude,
    max(latitude) AS max_latitude,
    min(longitude) AS min_longitude,
    max(longitude) AS max_longitude,
    count(row_id) - count(latitude) AS null_latitudes,
    count(DISTINCT hour)::INT AS distinct_hours,
    max(day_no)::BIGINT + 1 AS day_period
FROM widths
LEFT JOIN located USING (scope)
GROUP BY scope, column_count
