-- The labelled training rows of each cell and slot, and their mean demand.
SELECT geohash, slot, count(*) AS readings, avg(demand) AS slot_demand
FROM $labelled
WHERE geohash IS NOT NULL AND slot IS NOT NULL
GROUP BY geohash, slot
