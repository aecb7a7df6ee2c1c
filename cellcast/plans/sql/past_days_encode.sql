WITH days AS (
    SELECT geohash, day_no, hour, count(demand) AS n, sum(demand) AS total
    FROM $observations GROUP BY ALL
),
past AS (
    SELECT
        d.geohash, d.day_no, d.hour,
        sum(e.n) AS n,
        sum(e.total) AS total,
        sum(e.n) FILTER (e.hour = d.hour) AS hour_n,
        sum(e.total) FILTER (e.hour = d.hour) AS hour_total
    FROM days d
    JOIN days e ON e.geohash = d.geohash AND e.day_no < d.day_no
    GROUP BY ALL
)
SELECT
    split,
    row_id,
    coalesce(n, 0)::BIGINT AS cell_count,
    total / n AS cell_mean,
    coalesce(hour_n, 0)::BIGINT AS cell_hour_count,
    hour_total / hour_n AS cell_hour_mean
FROM $observations o
LEFT JOIN past p
    ON p.geohash = o.geohash AND p.day_no = o.day_no AND p.hour IS NOT DISTINCT FROM o.hour
