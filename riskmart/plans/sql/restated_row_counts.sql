-- The rows of every snapshot after the restatement.
-- using restated_bronze_loans as bronze_loans
SELECT * FROM snapshot_row_counts
