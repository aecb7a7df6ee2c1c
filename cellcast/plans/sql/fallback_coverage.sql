WITH known AS (SELECT DISTINCT geohash, hour FROM $labelled),
covered AS (
    SELECT
        time_bin,
        geohash,
        CASE
            WHEN EXISTS (FROM known k WHERE k.geohash = t.geohash AND k.hour = t.hour)
                THEN 'cell_hour'
            WHEN EXISTS (FROM known k WHERE k.geohash = t.geohash) THEN 'cell'
            ELSE 'none'
        END AS coverage
    FROM $observations t
    WHERE split = 'test'
)
SELECT
    time_bin,
    coverage,
    count(*) AS row_count,
    count(DISTINCT geohash) AS cells,
    count(*) / sum(count(*)) OVER (PARTITION BY time_bin) AS share
FROM covered
GROUP BY time_bin, coverage
