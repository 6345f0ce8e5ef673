-- Each month's 100 defaulted loans with the largest arrears.
SELECT
    snapshot_date,
    CAST(row_number() OVER (
        PARTITION BY snapshot_date ORDER BY overdue_amt DESC, dpd DESC, loan_id
    ) AS INTEGER) AS position,
    * EXCLUDE (snapshot_date)
FROM (
    SELECT
        snapshot_date,
        loan_id,
        min(customer_id) AS customer_id,
        max(overdue_amt) AS overdue_amt,
        max(dpd) AS dpd
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND silver_loans.dpd >= 30
    GROUP BY snapshot_date, loan_id
)
QUALIFY position <= 100
