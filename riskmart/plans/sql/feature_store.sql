-- Every loan row with its customer's features of the same date.
SELECT customer_id, snapshot_date, * EXCLUDE (customer_id, snapshot_date)
FROM loan_features
LEFT JOIN attribute_features USING (customer_id, snapshot_date)
LEFT JOIN financial_features USING (customer_id, snapshot_date)
LEFT JOIN clickstream_features USING (customer_id, snapshot_date)
