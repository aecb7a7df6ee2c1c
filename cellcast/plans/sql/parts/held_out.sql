-- The labelled training rows that all three members predicted, with their blend.
SELECT
    t.* EXCLUDE (fold), m.fold, pred_a, pred_b, pred_c,
    0.45 * pred_a + 0.45 * pred_b + 0.10 * pred_c AS prediction
FROM (SELECT DISTINCT * FROM member_holdout) m
JOIN $labelled t USING (row_id)
WHERE NOT isnan(pred_a + pred_b + pred_c)
