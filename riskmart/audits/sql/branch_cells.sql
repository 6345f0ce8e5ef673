-- One row per line and header field; the header line has no values.
SELECT
    file_id,
    line_no,
    CAST(position AS INTEGER) AS position,
    header[position] AS column_name,
    if(is_data, nullif(fields[position], ''), NULL) AS value,
    is_data
FROM (SELECT *, generate_subscripts(header, 1) AS position FROM branch_lines)
