-- Bronze loans with three months taken from the second export.
SELECT * FROM original_bronze_loans
WHERE snapshot_date NOT IN (DATE '2023-05-01', DATE '2024-02-01', DATE '2024-10-01')
UNION ALL
SELECT * FROM bronze_restatements
WHERE snapshot_date IN (DATE '2023-05-01', DATE '2024-02-01', DATE '2024-10-01')
