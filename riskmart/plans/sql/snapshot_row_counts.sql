-- The number of rows in every snapshot of the 15 tables.
WITH stored AS (
    SELECT 'bronze_loans' AS table_name, snapshot_date FROM bronze_loans
    UNION ALL SELECT 'bronze_attributes', snapshot_date FROM bronze_attributes
    UNION ALL SELECT 'bronze_financials', snapshot_date FROM bronze_financials
    UNION ALL SELECT 'bronze_clickstream', snapshot_date FROM bronze_clickstream
    UNION ALL SELECT 'silver_loans', snapshot_date FROM silver_loans
    UNION ALL SELECT 'silver_attributes', snapshot_date FROM silver_attributes
    UNION ALL SELECT 'silver_financials', snapshot_date FROM silver_financials
    UNION ALL SELECT 'silver_clickstream', snapshot_date FROM silver_clickstream
    UNION ALL SELECT 'loan_features', snapshot_date FROM loan_features
    UNION ALL SELECT 'attribute_features', snapshot_date FROM attribute_features
    UNION ALL SELECT 'financial_features', snapshot_date FROM financial_features
    UNION ALL SELECT 'clickstream_features', snapshot_date FROM clickstream_features
    UNION ALL SELECT 'label_store', snapshot_date FROM label_store
    UNION ALL SELECT 'feature_store', snapshot_date FROM feature_store
    UNION ALL SELECT 'training_table', snapshot_date FROM training_table
), expected AS (
    SELECT
        unnest([
            'bronze_loans', 'bronze_attributes', 'bronze_financials', 'bronze_clickstream',
            'silver_loans', 'silver_attributes', 'silver_financials', 'silver_clickstream',
            'loan_features', 'attribute_features', 'financial_features', 'clickstream_features',
            'label_store', 'feature_store', 'training_table'
        ]) AS table_name,
        snapshot_date
    FROM snapshots
)
SELECT table_name, snapshot_date, count(stored.table_name) AS row_count
FROM expected
LEFT JOIN stored USING (table_name, snapshot_date)
WHERE table_name <> 'training_table' OR snapshot_date >= DATE '2023-07-01'
GROUP BY ALL
