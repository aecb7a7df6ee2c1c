WITH variables AS (
    SELECT
        row_id,
        unnest(['demand', 'lanes', 'temperature', 'landmarks', 'large_vehicles']) AS name,
        unnest([demand, lanes, degrees, landmarks_flag, large_vehicles_flag]) AS value
    FROM $observations
    WHERE split = 'train'
),
names AS (SELECT unnest(['demand', 'lanes', 'temperature', 'landmarks', 'large_vehicles']) AS name),
paired AS (
    SELECT a.name AS variable_a, b.name AS variable_b, a.value AS x, b.value AS y
    FROM variables a JOIN variables b USING (row_id)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
)
SELECT
    a.name AS variable_a,
    b.name AS variable_b,
    count(x) AS row_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN paired ON paired.variable_a = a.name AND paired.variable_b = b.name
GROUP BY a.name, b.name
