-- Typed loan rows with zeros for missing amounts, and their delinquency.
WITH typed AS (
    SELECT
        * EXCLUDE (
            customer_id, loan_start_date, tenure, installment_num, loan_amt,
            due_amt, paid_amt, overdue_amt, balance, snapshot_date
        ),
        trim(customer_id, ' ') AS customer_id,
        TRY_CAST(regexp_extract(
            regexp_replace(loan_start_date, '^[ \t\r\n]*0000-', ''),
            '^[ \t\r\n]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?[ \t\r\n]*$', 1
        ) AS DATE) AS loan_start_date,
        coalesce(TRY_CAST(regexp_extract(
            installment_num,
            '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$', 1
        ) AS INTEGER), 0) AS installment_num,
        coalesce(nullif(nullif(TRY_CAST(regexp_extract(
            COLUMNS('^(due_amt|paid_amt|overdue_amt|balance)$'),
            '^[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$', 1
        ) AS FLOAT), 'inf'), '-inf'), 0),
        snapshot_date
    FROM bronze_loans
), counted AS (
    SELECT
        *,
        installment_num AS mob,
        coalesce(
            TRY_CAST(ceil(overdue_amt::DOUBLE / nullif(due_amt::DOUBLE, 0)) AS INTEGER), 0
        ) AS installments_missed
    FROM typed
), dated AS (
    SELECT
        *,
        CASE WHEN installments_missed BETWEEN 1 AND datediff('month', DATE '0001-01-01', snapshot_date)
            THEN CAST(snapshot_date - to_months(installments_missed) AS DATE)
        END AS first_missed_date
    FROM counted
)
SELECT *, CAST(if(overdue_amt > 0, snapshot_date - first_missed_date, 0) AS INTEGER) AS dpd
FROM dated
