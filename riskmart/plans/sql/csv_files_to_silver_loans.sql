-- Silver loans from the branches' files, with the line that each came from.
-- using branch_bronze_loans as bronze_loans
SELECT * FROM silver_loans
