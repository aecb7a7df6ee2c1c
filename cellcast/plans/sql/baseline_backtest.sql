WITH replayed AS (
    SELECT
        day_no,
        demand,
        cell_hour_mean,
        avg(demand) OVER (ORDER BY day_no GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS overall_mean,
        coalesce(cell_hour_mean, overall_mean) AS prediction
    FROM $labelled
    JOIN $past_days_encode USING (split, row_id)
    WHERE day_no IS NOT NULL
)
SELECT
    day_no,
    count(*) AS row_count,
    count(*) FILTER (cell_hour_mean IS NULL) AS fallback_rows,
    avg(abs(prediction - demand)) AS mae,
    $r2 AS r2
FROM replayed
WHERE overall_mean IS NOT NULL
GROUP BY day_no
