WITH versions AS (
    SELECT *, true AS was, row_id NOT IN (SELECT row_id FROM traffic_feed) AS stays FROM $labelled
    UNION ALL
    SELECT *, false, true FROM $current_versions WHERE demand IS NOT NULL
)
SELECT
    geohash,
    hour,
    count(*) FILTER (was) AS count_before,
    count(*) FILTER (stays) AS count_after,
    avg(demand) FILTER (was) AS mean_before,
    avg(demand) FILTER (stays) AS mean_after
FROM versions
WHERE geohash IS NOT NULL AND hour IS NOT NULL
GROUP BY geohash, hour
