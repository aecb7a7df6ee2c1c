WITH zoomed AS (
    SELECT *, left(box, k) AS area
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS k FROM $observations)
    WHERE length(box) >= k
),
sources AS (
    SELECT area, hour, count(*) AS n, avg(demand) AS mean
    FROM zoomed WHERE demand IS NOT NULL GROUP BY ALL
),
smallest AS (
    SELECT row_id, k, n, mean
    FROM zoomed JOIN sources USING (area, hour)
    WHERE split = 'test'
    QUALIFY k = max(k) OVER (PARTITION BY row_id)
)
SELECT
    row_id,
    coalesce(k, 0) AS prefix_length,
    coalesce(n, (SELECT count(*) FROM $labelled)) AS source_rows,
    coalesce(mean, (SELECT global_mean FROM $constants)) AS area_hour_mean
FROM traffic_test
LEFT JOIN smallest USING (row_id)
