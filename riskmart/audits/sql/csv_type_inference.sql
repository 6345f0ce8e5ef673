-- The first type that fits all values of a file's column.
WITH fits AS (
    SELECT
        file_id, position, column_name, value,
        regexp_full_match(value, '[+-]?[0-9]+') AS whole,
        TRY_CAST(regexp_extract(
            regexp_replace(value, '^[ \t\r\n]*0000-', ''),
            '^[ \t\r\n]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?[ \t\r\n]*$', 1
        ) AS DATE) AS day
    FROM branch_cells
)
SELECT
    file_id,
    position,
    column_name,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count_if(whole AND TRY_CAST(value AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN count_if(whole AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN count_if(regexp_full_match(
            value, 'NaN|[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*'
        )) THEN 'double'
        WHEN count_if(day IS NOT NULL AND regexp_full_match(value, '....-[0-9]{2}-[0-9]{2}'))
            THEN 'date'
        WHEN count(day) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS non_null
FROM fits
GROUP BY file_id, position, column_name
