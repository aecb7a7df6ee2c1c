WITH timed AS (
    SELECT
        *,
        epoch(received_at - TIMESTAMP '2025-03-02') > (day_no::BIGINT * 24 + hour + 1 + 2) * 3600
            AS is_late
    FROM $readings
    WHERE geohash IS NOT NULL AND slot IS NOT NULL
)
SELECT
    geohash,
    day_no,
    hour,
    count(*) FILTER (NOT is_late) AS on_time_rows,
    count(*) FILTER (is_late) AS late_rows,
    avg(demand) FILTER (NOT is_late) AS mean_demand,
    max(demand) FILTER (NOT is_late) AS max_demand
FROM timed
GROUP BY geohash, day_no, hour
