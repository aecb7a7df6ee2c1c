-- Each test row's place in the test file.
SELECT row_id, row_number() OVER (ORDER BY line_no) AS pos FROM traffic_test
