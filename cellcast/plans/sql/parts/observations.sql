-- The parsed rows of both splits.
SELECT * FROM $parsed WHERE split <> 'feed'
