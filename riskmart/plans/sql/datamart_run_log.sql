-- The snapshots that a backfill, a restatement and corrections write in turn, with their rows.
WITH counts AS MATERIALIZED (
    SELECT table_name, snapshot_date, a.row_count AS built, b.row_count AS restated, c.row_count AS corrected
    FROM snapshot_row_counts a
    JOIN restated_row_counts b USING (table_name, snapshot_date)
    JOIN corrected_row_counts c USING (table_name, snapshot_date)
), changed AS (
    SELECT unnest([DATE '2023-05-01', DATE '2024-02-01', DATE '2024-10-01']) AS day
), entries AS (
    SELECT 'backfill' AS run_name, table_name, snapshot_date, 0 AS rows_before, built AS rows_after
    FROM counts
    UNION ALL
    SELECT 'restate', table_name, snapshot_date, built, restated
    FROM counts
    WHERE snapshot_date IN (SELECT day FROM changed) AND table_name IN (
        'bronze_loans', 'silver_loans', 'loan_features', 'label_store', 'feature_store', 'training_table'
    ) OR table_name = 'training_table' AND snapshot_date - INTERVAL 6 MONTH IN (SELECT day FROM changed)
    UNION ALL
    SELECT 'correct', table_name, snapshot_date, restated, corrected
    FROM counts
    WHERE table_name IN ('silver_financials', 'financial_features', 'feature_store', 'training_table')
        AND snapshot_date - if(table_name = 'training_table', 6, 0) * INTERVAL 1 MONTH
            IN (SELECT snapshot_date FROM winning_corrections)
)
SELECT *, rows_before > 0 AND rows_after = 0 AS emptied FROM entries
