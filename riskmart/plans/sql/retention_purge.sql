-- The rows of every snapshot, with and without the customers last seen before 2024.
WITH stored (table_name, snapshot_date, customer_id, featured_id) AS (
    SELECT 'bronze_loans', snapshot_date, trim(customer_id, ' '), NULL FROM bronze_loans
    UNION ALL SELECT 'bronze_attributes', snapshot_date, trim(customer_id, ' '), NULL FROM bronze_attributes
    UNION ALL SELECT 'bronze_financials', snapshot_date, trim(customer_id, ' '), NULL FROM bronze_financials
    UNION ALL SELECT 'bronze_clickstream', snapshot_date, trim(customer_id, ' '), NULL FROM bronze_clickstream
    UNION ALL SELECT 'silver_loans', snapshot_date, customer_id, NULL FROM silver_loans
    UNION ALL SELECT 'silver_attributes', snapshot_date, customer_id, NULL FROM silver_attributes
    UNION ALL SELECT 'silver_financials', snapshot_date, customer_id, NULL FROM silver_financials
    UNION ALL SELECT 'silver_clickstream', snapshot_date, customer_id, NULL FROM silver_clickstream
    UNION ALL SELECT 'loan_features', snapshot_date, customer_id, NULL FROM loan_features
    UNION ALL SELECT 'attribute_features', snapshot_date, customer_id, NULL FROM attribute_features
    UNION ALL SELECT 'financial_features', snapshot_date, customer_id, NULL FROM financial_features
    UNION ALL SELECT 'clickstream_features', snapshot_date, customer_id, NULL FROM clickstream_features
    UNION ALL SELECT 'label_store', snapshot_date, customer_id, NULL FROM label_store
    UNION ALL SELECT 'feature_store', snapshot_date, customer_id, NULL FROM feature_store
    UNION ALL SELECT 'training_table', l.snapshot_date, l.customer_id, f.customer_id
    FROM label_store l
    JOIN feature_store f
        ON f.loan_id = l.loan_id AND f.snapshot_date = CAST(l.snapshot_date - INTERVAL 6 MONTH AS DATE)
), lapsed AS (
    SELECT customer_id
    FROM stored
    WHERE table_name LIKE 'bronze%' AND customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING max(snapshot_date) < DATE '2024-01-01'
), erased AS (
    SELECT table_name, snapshot_date, count(*) AS lost
    FROM stored
    WHERE customer_id IN (SELECT * FROM lapsed) OR featured_id IN (SELECT * FROM lapsed)
    GROUP BY ALL
)
SELECT table_name, snapshot_date, row_count AS rows_before, row_count - coalesce(lost, 0) AS rows_after
FROM snapshot_row_counts
LEFT JOIN erased USING (table_name, snapshot_date)
