-- The columns of each feed.
SELECT 'loan_daily' AS feed, column_name FROM (DESCRIBE loan_daily)
UNION ALL SELECT 'attributes', column_name FROM (DESCRIBE customer_attributes)
UNION ALL SELECT 'financials', column_name FROM (DESCRIBE customer_financials)
UNION ALL SELECT 'clickstream', column_name FROM (DESCRIBE customer_clickstream)
