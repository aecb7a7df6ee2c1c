-- Each observed pair of categories, with the code of both and of the pair.
WITH coded AS (
    SELECT
        *,
        (dense_rank() OVER (ORDER BY road_type_raw) - 1)::INT AS road_type_le,
        (dense_rank() OVER (ORDER BY weather_raw) - 1)::INT AS weather_le
    FROM (SELECT DISTINCT road_type_raw, weather_raw FROM $observations)
)
SELECT
    *,
    road_type_le || '_' || weather_le AS road_weather_interaction,
    (rank() OVER (ORDER BY road_type_le || '_' || weather_le) - 1)::INT AS road_weather_le
FROM coded
