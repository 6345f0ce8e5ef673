-- Each label with its loan's features of six months earlier.
SELECT l.*, f.* EXCLUDE (loan_id, customer_id, snapshot_date)
FROM label_store l
JOIN feature_store f
    ON f.loan_id = l.loan_id AND f.snapshot_date = CAST(l.snapshot_date - INTERVAL 6 MONTH AS DATE)
