-- The cleaned loans of every day, with three days taken from the second export.
-- using daily_snapshots as snapshots
SELECT * FROM restated_silver_loans
