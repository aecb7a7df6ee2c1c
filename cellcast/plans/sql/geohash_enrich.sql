SELECT
    split, row_id, latitude, longitude, lat_err, lon_err, length(geohash)::INT AS geohash_precision
FROM $observations
LEFT JOIN $boxes USING (box)
