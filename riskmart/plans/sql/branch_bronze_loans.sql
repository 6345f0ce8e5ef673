-- The lines of acceptable loan files as bronze rows. Of a repeated column the first counts.
WITH named AS (
    SELECT file_id, line_no, column_name, value
    FROM csv_feed_read
    WHERE file_id IN (
        SELECT file_id FROM csv_header_check WHERE feed = 'loan_daily' AND status = 'ok'
    )
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no, column_name ORDER BY position) = 1
), lines AS (
    PIVOT named ON column_name IN (
        'loan_id', 'customer_id', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt',
        'due_amt', 'paid_amt', 'overdue_amt', 'balance', 'snapshot_date'
    ) USING any_value(value) GROUP BY file_id, line_no
)
SELECT * FROM (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(
            snapshot_date, '^[ \t\r\n]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]00:00:00)?[ \t\r\n]*$', 1
        ) AS DATE) AS snapshot_date
    )
    FROM lines
)
WHERE snapshot_date IN (SELECT snapshot_date FROM snapshots)
