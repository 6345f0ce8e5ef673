-- The bronze loans of the first export, whatever stands in for them elsewhere.
-- using bronze_loans as bronze_loans
SELECT * FROM bronze_loans
