WITH zoomed AS (
    SELECT left(box, k) AS area, hour, demand
    FROM (SELECT *, unnest([3, 4, 5, 6]) AS k FROM $labelled)
    WHERE length(box) >= k
),
peaks AS (
    SELECT area, hour AS peak_hour
    FROM zoomed WHERE hour IS NOT NULL GROUP BY area, hour
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY avg(demand) DESC, hour) = 1
)
SELECT
    area,
    length(area)::INT AS prefix_length,
    latitude,
    longitude,
    count(*) AS row_count,
    avg(demand) AS mean_demand,
    max(demand) AS max_demand,
    peak_hour
FROM zoomed
JOIN $boxes ON box = area
LEFT JOIN peaks USING (area)
GROUP BY ALL
