WITH predictions AS (
    SELECT
        fold,
        demand,
        unnest(['a', 'b', 'c', 'blend']) AS predictor,
        unnest([pred_a, pred_b, pred_c, h.prediction]) AS prediction
    FROM $held_out h
),
scores AS (
    SELECT predictor, coalesce(fold::VARCHAR, 'all') AS fold, count(*) AS row_count, $r2 AS r2
    FROM predictions
    GROUP BY predictor, ROLLUP (predictions.fold)
)
SELECT *, CASE WHEN r2 < 0 THEN 0 ELSE 100 * r2 END AS score FROM scores
