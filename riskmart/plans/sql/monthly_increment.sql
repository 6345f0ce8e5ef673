-- The training rows of the month after the standard history.
-- using snapshots_with_next_month as snapshots
SELECT * FROM training_table_headline WHERE snapshot_date = DATE '2025-01-01'
