-- Labels under three definitions of default.
SELECT
    loan_id,
    customer_id,
    if(dpd >= days, 1, 0) AS label,
    days || 'dpd_' || mob || 'mob' AS label_def,
    snapshot_date
FROM silver_loans
JOIN (VALUES (30, 6), (60, 9), (90, 12)) AS definitions(days, mob) USING (mob)
