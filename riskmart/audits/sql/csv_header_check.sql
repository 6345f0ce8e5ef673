-- Each file's header against its feed's columns, and its ragged lines.
WITH files AS (
    SELECT
        file_id,
        feed,
        header,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (len(fields) <> len(header)) AS ragged_lines
    FROM branch_lines
    GROUP BY ALL
), compared AS (
    SELECT
        files.*,
        required,
        [name FOR name IN required IF NOT list_contains(header, name)] AS missing,
        [name FOR name IN header IF name <> '' AND NOT list_contains(required, name)] AS extra
    FROM files
    LEFT JOIN (SELECT feed, list(column_name) AS required FROM feed_columns GROUP BY feed) USING (feed)
)
SELECT
    file_id,
    feed,
    CASE
        WHEN required IS NULL THEN 'unknown_feed'
        WHEN len(missing) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS status,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
    data_lines,
    ragged_lines
FROM compared
