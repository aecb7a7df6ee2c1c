WITH forecasts AS (
    SELECT day_no, demand, coalesce(mean, (SELECT global_mean FROM $constants)) AS prediction
    FROM $readings
    LEFT JOIN (SELECT geohash, hour, avg(demand) AS mean FROM $labelled GROUP BY ALL)
        USING (geohash, hour)
    WHERE day_no IS NOT NULL
),
days AS (
    SELECT day_no, count(*) AS row_count, avg(abs(prediction - demand)) AS mae, $r2 AS r2
    FROM forecasts GROUP BY day_no
)
SELECT *, CASE WHEN r2 < 0 THEN 0 ELSE 100 * r2 END AS score FROM days
