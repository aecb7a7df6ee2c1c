-- The parsed training rows whose demand is known.
SELECT * FROM $parsed WHERE split = 'train' AND demand IS NOT NULL
