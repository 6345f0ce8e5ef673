-- Rows and amounts per month and days-past-due bucket.
SELECT
    snapshot_date,
    CASE
        WHEN dpd IS NULL THEN 'unknown'
        WHEN dpd = 0 THEN 'current'
        WHEN dpd < 30 THEN '1-29'
        WHEN dpd < 60 THEN '30-59'
        WHEN dpd < 90 THEN '60-89'
        ELSE '90+'
    END AS bucket,
    count(*) AS loan_rows,
    sum(due_amt::DOUBLE) AS due_amt,
    sum(paid_amt::DOUBLE) AS paid_amt,
    sum(overdue_amt::DOUBLE) AS overdue_amt,
    sum(balance::DOUBLE) AS balance
FROM silver_loans
GROUP BY ALL
