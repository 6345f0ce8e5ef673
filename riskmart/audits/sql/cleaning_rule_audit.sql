-- Per column, the values lost at each step of cleaning.
WITH typed_loans AS (
    SELECT
        TRY_CAST(regexp_extract(
            installment_num,
            '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$', 1
        ) AS INTEGER) AS installment_num,
        nullif(nullif(TRY_CAST(regexp_extract(
            COLUMNS('^(due_amt|paid_amt|overdue_amt|balance)$'),
            '^[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$', 1
        ) AS FLOAT), 'inf'), '-inf')
    FROM bronze_loans
), counts(feed, step, column_name, n) AS (
    SELECT 'loan_daily', 'present', * FROM (UNPIVOT (
        SELECT count(COLUMNS('^(installment_num|due_amt|paid_amt|overdue_amt|balance)$')) FROM bronze_loans
    ) ON COLUMNS(*))
    UNION ALL SELECT 'loan_daily', 'readable', * FROM (UNPIVOT (
        SELECT count(COLUMNS(*)) FROM typed_loans
    ) ON COLUMNS(*))
    UNION ALL SELECT 'loan_daily', 'kept', * FROM (UNPIVOT (
        SELECT count(COLUMNS(*)) FROM typed_loans
    ) ON COLUMNS(*))
    UNION ALL SELECT 'attributes', 'present', * FROM (UNPIVOT (
        SELECT count(COLUMNS('^(age|occupation)$')) FROM bronze_attributes
    ) ON COLUMNS(*))
    UNION ALL SELECT 'attributes', 'readable', * FROM (UNPIVOT (
        SELECT count(COLUMNS('^(age|occupation)$')) FROM typed_attributes
    ) ON COLUMNS(*))
    UNION ALL SELECT 'attributes', 'kept', * FROM (UNPIVOT (
        SELECT count(COLUMNS('^(age|occupation)$')) FROM silver_attributes
    ) ON COLUMNS(*))
    UNION ALL SELECT 'financials', 'present', * FROM (UNPIVOT (
        SELECT count(COLUMNS(* EXCLUDE (
            customer_id, type_of_loan, credit_history_age, snapshot_date
        ))) FROM bronze_financials
    ) ON COLUMNS(*))
    UNION ALL SELECT 'financials', 'readable', * FROM (UNPIVOT (
        SELECT count(COLUMNS(* EXCLUDE (
            customer_id, type_of_loan, credit_history_age, snapshot_date
        ))) FROM typed_financials
    ) ON COLUMNS(*))
    UNION ALL SELECT 'financials', 'kept', * FROM (UNPIVOT (
        SELECT count(COLUMNS(* EXCLUDE (
            customer_id, type_of_loan, credit_history_age, snapshot_date
        ))) FROM silver_financials
    ) ON COLUMNS(*))
    UNION ALL SELECT 'clickstream', 'present', * FROM (UNPIVOT (
        SELECT count(COLUMNS('^fe_')) FROM bronze_clickstream
    ) ON COLUMNS(*))
    UNION ALL SELECT 'clickstream', 'readable', * FROM (UNPIVOT (
        SELECT count(COLUMNS('^fe_')) FROM silver_clickstream
    ) ON COLUMNS(*))
    UNION ALL SELECT 'clickstream', 'kept', * FROM (UNPIVOT (
        SELECT count(COLUMNS('^fe_')) FROM silver_clickstream
    ) ON COLUMNS(*))
), sizes(feed, row_count) AS (
    SELECT 'loan_daily', count(*) FROM bronze_loans
    UNION ALL SELECT 'attributes', count(*) FROM bronze_attributes
    UNION ALL SELECT 'financials', count(*) FROM bronze_financials
    UNION ALL SELECT 'clickstream', count(*) FROM bronze_clickstream
)
SELECT
    feed,
    column_name,
    row_count - present AS missing,
    present - readable AS unreadable,
    readable - kept AS rejected,
    kept
FROM (PIVOT counts ON step IN ('present', 'readable', 'kept') USING any_value(n))
JOIN sizes USING (feed)
