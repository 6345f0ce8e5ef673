-- Web activity read as integers.
SELECT
    TRY_CAST(regexp_extract(
        COLUMNS('^fe_'),
        '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$', 1
    ) AS INTEGER),
    trim(customer_id, ' ') AS customer_id,
    snapshot_date
FROM bronze_clickstream
