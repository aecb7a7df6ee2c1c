SELECT
    day_no,
    time_bin,
    row_number() OVER (
        PARTITION BY day_no, time_bin ORDER BY avg(demand) DESC, count(*) DESC, geohash
    )::INT AS pos,
    geohash,
    count(*) AS row_count,
    avg(demand) AS mean_demand
FROM $labelled
WHERE geohash IS NOT NULL AND slot IS NOT NULL
GROUP BY day_no, time_bin, geohash
QUALIFY pos <= 10
