-- Backfill requests with their dates read strictly; a bad one is null.
SELECT
    request_id,
    source_name,
    label_offset_months,
    TRY_CAST(regexp_extract(
        regexp_replace(COLUMNS('_date$'), '^0000-', ''), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'
    ) AS DATE)
FROM backfill_requests
