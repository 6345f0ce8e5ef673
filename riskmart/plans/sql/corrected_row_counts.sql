-- The rows of every snapshot after the restatement and the corrections.
-- using merged_financials as silver_financials
SELECT * FROM restated_row_counts
