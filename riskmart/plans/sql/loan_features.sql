-- Silver loans with the share of the bill that was paid, and an overdue flag.
SELECT
    *,
    if(due_amt > 0, paid_amt::DOUBLE / due_amt::DOUBLE, NULL) AS repayment_ratio,
    if(overdue_amt > 0, 1, 0) AS is_overdue
FROM silver_loans
