WITH wanted AS (
    SELECT *, unnest((SELECT list(submission_id) FROM submission_files)) AS submission_id
    FROM $test_order
),
given AS (
    SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY line_no) AS pos
    FROM submission_rows
),
tallies AS (
    SELECT
        submission_id,
        count(line_no) AS lines,
        count(line_no) FILTER (given.row_id IS NULL)
            + count(line_no) FILTER (demand IS NULL OR isnan(demand)) AS missing,
        count(*) FILTER (NOT coalesce(given.row_id = wanted.row_id, false)) AS misaligned
    FROM wanted FULL JOIN given USING (submission_id, pos)
    GROUP BY submission_id
),
checks AS (
    SELECT
        submission_id,
        unnest(['row_count', 'columns', 'no_nulls', 'id_alignment']) AS check_name,
        unnest([(SELECT count(*) FROM traffic_test)::VARCHAR, 'Index,demand', '0', '0'])
            AS expected,
        unnest([
            coalesce(lines, 0)::VARCHAR,
            array_to_string(header_names, ','),
            coalesce(missing, 0)::VARCHAR,
            coalesce(misaligned, 0)::VARCHAR
        ]) AS actual
    FROM submission_files
    LEFT JOIN tallies USING (submission_id)
)
SELECT *, actual = expected AS passed FROM checks
