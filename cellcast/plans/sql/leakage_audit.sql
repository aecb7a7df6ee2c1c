WITH grouped AS (
    SELECT
        fold,
        demand,
        unnest(['cell', 'cell_hour']) AS encoding,
        unnest([geohash, hour || ' ' || geohash]) AS name
    FROM $labelled
),
predicted AS (
    SELECT
        encoding,
        demand,
        count(name) OVER own_group = 1 AS is_lone,
        if(name IS NULL, avg(demand) OVER everyone, avg(demand) OVER own_group) AS in_sample,
        coalesce(
            if(name IS NULL, NULL, avg(demand) OVER (own_group ORDER BY fold
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)),
            avg(demand) OVER (everyone ORDER BY fold
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
        ) AS out_of_fold
    FROM grouped
    WINDOW everyone AS (PARTITION BY encoding), own_group AS (PARTITION BY encoding, name)
),
scores AS (
    SELECT encoding, kind, count(*) AS n, count(*) FILTER (is_lone) AS lone, $r2 AS r2
    FROM predicted UNPIVOT INCLUDE NULLS (prediction FOR kind IN (in_sample, out_of_fold))
    GROUP BY encoding, kind
)
SELECT
    encoding,
    coalesce(max(n), 0) AS row_count,
    coalesce(max(lone), 0) AS lone_rows,
    max(r2) FILTER (kind = 'in_sample') AS r2_in_sample,
    max(r2) FILTER (kind = 'out_of_fold') AS r2_out_of_fold
FROM (VALUES ('cell'), ('cell_hour')) encodings (encoding)
LEFT JOIN scores USING (encoding)
GROUP BY encoding
