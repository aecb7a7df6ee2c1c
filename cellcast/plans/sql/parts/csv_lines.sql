-- Every archived line with its unquoted fields.
WITH contents AS (
    SELECT file_name, line_no, rtrim(ltrim(line_text, chr(65279)), chr(13)) AS content
    FROM traffic_csv
),
tokenized AS (
    SELECT *, regexp_extract_all(content || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1) AS tokens
    FROM contents
)
SELECT
    * EXCLUDE (tokens),
    NOT regexp_full_match(content || ',', '(("([^"]|"")*")?([^",][^,]*)?,)*') AS open_quote,
    [
        CASE WHEN starts_with(token, '"')
            THEN replace(regexp_replace(token, '^"((?:[^"]|"")*)"', '\1'), '""', '"')
            ELSE token END
        FOR token IN tokens
    ] AS fields
FROM tokenized
