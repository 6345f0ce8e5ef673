-- Every line that is not blank, split into fields, beside its file's header.
WITH split AS (
    SELECT
        file_id,
        line_no,
        feed,
        [
            if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '\"', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\")*"|[^,]*),', 1)
        ] AS fields
    FROM feed_lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT
    file_id,
    line_no,
    fields,
    first(feed) OVER file AS feed,
    first([lower(name) FOR name IN fields]) OVER file AS header,
    row_number() OVER file > 1 AS is_data
FROM split
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
