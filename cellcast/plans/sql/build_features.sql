SELECT * EXCLUDE (delivery_id) FROM $encoded WHERE split <> 'feed'
