-- Silver loans of every day.
-- using daily_snapshots as snapshots
SELECT * FROM silver_loans
