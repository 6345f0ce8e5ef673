-- Per label date, the labels without a pair and the pairs that look suspect.
WITH pairs AS (
    SELECT
        l.*,
        f.loan_id IS NOT NULL AS paired,
        f.mob,
        f.is_overdue,
        f.customer_id AS feature_customer
    FROM (SELECT *, row_number() OVER () AS label_row FROM label_store) l
    LEFT JOIN feature_store f
        ON f.loan_id = l.loan_id
        AND f.snapshot_date = CAST(l.snapshot_date - INTERVAL 6 MONTH AS DATE)
)
SELECT
    snapshot_date,
    count(DISTINCT label_row) AS labels,
    count(*) FILTER (NOT paired) AS unpaired_labels,
    count(*) FILTER (paired) AS training_rows,
    count(*) FILTER (mob <> 0) AS not_at_start,
    count(*) FILTER (is_overdue = 1) AS already_overdue,
    count(*) FILTER (paired AND customer_id IS DISTINCT FROM feature_customer) AS other_customer
FROM snapshots
LEFT JOIN pairs USING (snapshot_date)
WHERE snapshot_date >= DATE '2023-07-01'
GROUP BY snapshot_date
