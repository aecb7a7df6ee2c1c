SELECT
    weather_raw AS weather,
    5 * floor(degrees / 5)::BIGINT AS band_from,
    count(*) AS row_count,
    avg(demand) AS mean_demand,
    avg(usual) AS usual_demand,
    avg(demand) / nullif(avg(usual), 0) AS lift
FROM (
    SELECT *, avg(demand) OVER (PARTITION BY geohash, hour) AS usual
    FROM $labelled WHERE geohash IS NOT NULL AND hour IS NOT NULL
)
WHERE degrees IS NOT NULL
GROUP BY weather_raw, band_from
