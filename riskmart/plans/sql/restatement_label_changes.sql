-- The labels that the restatement adds, removes or flips.
WITH old AS (
    SELECT loan_id, snapshot_date, max(label) AS old_label FROM label_store GROUP BY ALL
), new AS (
    SELECT loan_id, snapshot_date, max(label) AS new_label FROM restated_label_store GROUP BY ALL
)
SELECT
    loan_id, snapshot_date, old_label, new_label,
    CASE
        WHEN old_label IS NULL THEN 'added'
        WHEN new_label IS NULL THEN 'removed'
        WHEN new_label = 1 THEN 'to_default'
        ELSE 'to_good'
    END AS change
FROM old
FULL JOIN new USING (loan_id, snapshot_date)
WHERE loan_id IS NOT NULL AND old_label IS DISTINCT FROM new_label
