SELECT
    geohash,
    min(slot) AS first_slot,
    max(slot) AS last_slot,
    count(*) AS slots_seen,
    count(*) FILTER (readings >= 2) AS crowded_slots,
    count(*) FILTER (next_slot > slot + 1) AS gaps,
    coalesce(max(next_slot - slot - 1), 0) AS longest_gap
FROM (SELECT *, lead(slot) OVER (PARTITION BY geohash ORDER BY slot) AS next_slot FROM $slots)
GROUP BY geohash
