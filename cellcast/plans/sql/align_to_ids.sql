WITH accepted AS (
    SELECT submission_id FROM submission_rows
    GROUP BY submission_id HAVING count(row_id) = count(DISTINCT row_id)
)
SELECT
    submission_id,
    row_id,
    pos,
    CASE WHEN NOT isnan(demand) THEN least(greatest(demand, 0), 1) END AS demand
FROM (
    SELECT *, unnest((SELECT list(submission_id) FROM accepted)) AS submission_id FROM $test_order
)
LEFT JOIN submission_rows USING (submission_id, row_id)
