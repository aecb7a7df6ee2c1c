WITH blends AS (
    SELECT row_id, 0.45 * pred_a + 0.45 * pred_b + 0.10 * pred_c AS blend
    FROM (SELECT DISTINCT * FROM member_test)
    WHERE NOT isnan(blend)
)
SELECT
    row_id,
    pos,
    count(blend)::INT AS folds_used,
    CASE WHEN avg(blend) < 0 THEN 0 WHEN avg(blend) > 1 THEN 1 ELSE avg(blend) END AS demand
FROM $test_order
LEFT JOIN blends USING (row_id)
GROUP BY row_id, pos
