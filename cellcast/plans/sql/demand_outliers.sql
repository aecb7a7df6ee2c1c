WITH usual AS (
    SELECT geohash, hour, avg(demand) AS usual_demand, stddev_samp(demand) AS deviation
    FROM $labelled GROUP BY geohash, hour HAVING min(demand) < max(demand)
)
SELECT row_id, geohash, hour, demand, usual_demand, (demand - usual_demand) / deviation AS z_score
FROM $labelled
JOIN usual USING (geohash, hour)
WHERE abs(z_score) > 3
