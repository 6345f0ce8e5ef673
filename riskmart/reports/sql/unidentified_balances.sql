-- Each month's balance on rows without a loan id.
SELECT snapshot_date, coalesce(sum(balance::DOUBLE) FILTER (loan_id IS NULL), 0) AS unidentified
FROM silver_loans
GROUP BY snapshot_date
