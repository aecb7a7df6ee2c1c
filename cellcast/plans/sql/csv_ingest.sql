WITH lines AS $csv_lines,
records AS (
    SELECT
        l.*,
        len(h.fields) AS width,
        map(h.fields, [
            CASE WHEN l.fields[i] NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')
                THEN l.fields[i] END
            FOR i IN generate_series(1, len(h.fields))
        ]) AS field
    FROM lines l
    JOIN lines h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no > 1 AND l.content <> ''
),
judged AS (
    SELECT
        *,
        CASE
            WHEN open_quote THEN 'open_quote'
            WHEN len(fields) > width THEN 'extra_fields'
            WHEN try_cast(regexp_extract(field['Index'], '^[+-]?[0-9]+\z') AS BIGINT) IS NULL
                THEN 'bad_index'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN field END AS ok
    FROM records
)
SELECT
    file_name,
    line_no,
    split_part(file_name, '/', 1) AS split,
    status,
    ok['Index']::BIGINT AS row_id,
    ok['geohash'] AS geohash,
    try_cast(regexp_extract(ok['day'], '^[+-]?[0-9]+\z') AS INT) AS day_no,
    ok['timestamp'] AS clock,
    CASE WHEN isfinite(try_cast(ok['demand'] AS DOUBLE)) THEN ok['demand']::DOUBLE END AS demand,
    ok['RoadType'] AS road_type,
    try_cast(regexp_extract(ok['lanes'], '^[+-]?[0-9]+\z') AS INT) AS lanes,
    ok['LargeVehicles'] AS large_vehicles,
    ok['Landmarks'] AS landmarks,
    ok['Temperature'] AS temperature,
    ok['Weather'] AS weather
FROM judged
