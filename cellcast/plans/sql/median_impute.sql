SELECT
    split,
    row_id,
    coalesce(degrees, (SELECT temperature_median FROM $constants)) AS temperature,
    degrees IS NULL AS was_filled
FROM $observations
