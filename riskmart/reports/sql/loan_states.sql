-- Each loan's worst state in each month.
SELECT
    loan_id,
    snapshot_date,
    max(balance)::DOUBLE AS max_balance,
    max(overdue_amt) AS max_overdue,
    max(dpd) AS max_dpd,
    CASE
        WHEN max_dpd IS NULL THEN 'unknown'
        WHEN max_dpd = 0 THEN 'current'
        WHEN max_dpd < 30 THEN '1-29'
        WHEN max_dpd < 60 THEN '30-59'
        WHEN max_dpd < 90 THEN '60-89'
        ELSE '90+'
    END AS bucket
FROM silver_loans
WHERE loan_id IS NOT NULL
GROUP BY loan_id, snapshot_date
