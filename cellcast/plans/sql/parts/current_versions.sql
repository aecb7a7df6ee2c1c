-- The parsed delivery that is the current version of each row in the feed.
SELECT * FROM $parsed
WHERE split = 'feed'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, delivery_id DESC) = 1
