-- Each delivered row's feed, the day that its date text names, and that day if it is at midnight.
SELECT
    feed,
    TRY_CAST(regexp_extract(
        regexp_replace(snapshot_date, '^[ \t\r\n]*0000-', ''),
        '^[ \t\r\n]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?[ \t\r\n]*$', 1
    ) AS DATE) AS day,
    TRY_CAST(regexp_extract(
        snapshot_date, '^[ \t\r\n]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]00:00:00)?[ \t\r\n]*$', 1
    ) AS DATE) AS midnight
FROM (
    SELECT 'loan_daily' AS feed, snapshot_date FROM loan_daily
    UNION ALL SELECT 'attributes', snapshot_date FROM customer_attributes
    UNION ALL SELECT 'financials', snapshot_date FROM customer_financials
    UNION ALL SELECT 'clickstream', snapshot_date FROM customer_clickstream
)
