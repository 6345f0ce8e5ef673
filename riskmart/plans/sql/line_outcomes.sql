-- Every data line of the branches' files, by the first reason that applies to it.
WITH dated AS (
    SELECT *, fields[list_position(header, 'snapshot_date')] AS date_text
    FROM branch_lines
    JOIN (SELECT file_id, status FROM csv_header_check) USING (file_id)
    JOIN (SELECT file_id, line_no, line_text FROM feed_lines) USING (file_id, line_no)
    WHERE is_data
), judged AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(
            date_text,
            '^[ \t\r\n]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?[ \t\r\n]*$', 1
        ) AS DATE) AS day,
        CASE
            WHEN status <> 'ok' THEN status
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN day IS NULL OR year(day) < 1 THEN 'no_date'
            WHEN day NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' THEN 'outside_range'
            WHEN day(day) <> 1 OR date_text LIKE '%:%' AND date_text NOT LIKE '%00:00:00%'
                THEN 'not_month_start'
            ELSE 'ingested'
        END AS outcome
    FROM dated
)
SELECT
    file_id,
    line_no,
    feed,
    outcome,
    if(outcome = 'ingested', day, NULL) AS snapshot_date,
    if(outcome IN ('ingested', 'outside_range', 'not_month_start'), NULL, line_text) AS quarantined_text
FROM judged
