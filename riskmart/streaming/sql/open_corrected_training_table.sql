-- Training rows of all months, with the corrected financials.
-- using open_snapshots as snapshots
-- using merged_financials as silver_financials
SELECT * FROM training_table_headline
