WITH lines AS (
    SELECT *, count(row_id) OVER (PARTITION BY split, row_id) AS copies FROM $csv_ingest
),
headers AS (
    SELECT
        file_name,
        fields,
        [
            'Index', 'geohash', 'day', 'timestamp', 'RoadType', 'lanes', 'LargeVehicles',
            'Landmarks', 'Temperature', 'Weather'
        ] || CASE WHEN starts_with(file_name, 'train/') THEN ['demand'] ELSE [] END AS expected
    FROM $csv_lines
    WHERE line_no = 1
)
SELECT
    file_name,
    count(status) AS data_lines,
    count(*) FILTER (status <> 'ok') AS rejected_lines,
    count(*) FILTER (copies > 1) AS clashing_lines,
    list_sort([name FOR name IN expected IF name NOT IN fields]) AS missing_columns,
    list_sort([name FOR name IN fields IF name NOT IN expected]) AS extra_columns
FROM headers
LEFT JOIN lines USING (file_name)
GROUP BY file_name, fields, expected
