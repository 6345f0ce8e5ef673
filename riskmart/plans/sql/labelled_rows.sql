-- The labels of both labelled tables.
SELECT 'label_store' AS table_name, snapshot_date, label, label_def FROM label_store
UNION ALL
SELECT 'training_table', snapshot_date, label, label_def FROM training_table
