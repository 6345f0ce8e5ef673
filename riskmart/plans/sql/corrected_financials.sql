-- Silver financials in which each corrected customer and month has only its winning correction.
SELECT * FROM silver_financials ANTI JOIN winning_corrections USING (customer_id, snapshot_date)
UNION ALL BY NAME
SELECT * FROM winning_corrections
