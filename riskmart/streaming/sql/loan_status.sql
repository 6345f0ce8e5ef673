-- Each loan's latest delinquency and its history of defaults.
SELECT
    loan_id,
    max(snapshot_date) AS last_snapshot,
    first(dpd ORDER BY snapshot_date DESC, dpd DESC NULLS LAST) AS current_dpd,
    max(dpd) AS max_dpd,
    min(snapshot_date) FILTER (dpd >= 30) AS first_default_date,
    CAST(count(DISTINCT snapshot_date) FILTER (dpd >= 30) AS INTEGER) AS months_in_default
FROM silver_loans
WHERE loan_id IS NOT NULL
GROUP BY loan_id
