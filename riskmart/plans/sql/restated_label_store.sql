-- Labels after the restatement.
-- using restated_bronze_loans as bronze_loans
SELECT * FROM label_store
