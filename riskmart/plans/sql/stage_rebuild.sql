-- The defaults of each labelled snapshot at 30 and at 60 days past due.
WITH expected AS (
    SELECT unnest(['label_store', 'training_table']) AS table_name, snapshot_date FROM snapshots
), counted AS (
    SELECT *, false AS rebuilt FROM labelled_rows
    UNION ALL
    SELECT *, true FROM strictly_labelled_rows
)
SELECT
    table_name,
    snapshot_date,
    max(label_def) FILTER (rebuilt) AS label_def,
    count(label) FILTER (rebuilt) AS row_count,
    count(label) FILTER (label = 1 AND NOT rebuilt) AS defaults_before,
    count(label) FILTER (label = 1 AND rebuilt) AS defaults_after
FROM expected
LEFT JOIN counted USING (table_name, snapshot_date)
WHERE table_name = 'label_store' OR snapshot_date >= DATE '2023-07-01'
GROUP BY table_name, snapshot_date
