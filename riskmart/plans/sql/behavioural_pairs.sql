-- Each month-nine label with its loan's features of three months earlier.
SELECT l.*, f.* EXCLUDE (loan_id, customer_id, snapshot_date)
FROM label_store_definitions l
JOIN feature_store f
    ON f.loan_id = l.loan_id AND f.snapshot_date = CAST(l.snapshot_date - INTERVAL 3 MONTH AS DATE)
WHERE l.label_def = '60dpd_9mob'
