-- Per month, the good labels that may hide a default.
WITH good AS (
    SELECT
        snapshot_date,
        dpd,
        EXISTS (
            SELECT 1 FROM silver_loans o
            WHERE o.loan_id = l.loan_id AND o.dpd >= 30 AND o.snapshot_date < l.snapshot_date
        ) AS earlier,
        EXISTS (
            SELECT 1 FROM silver_loans o
            WHERE o.loan_id = l.loan_id AND o.dpd >= 30 AND o.snapshot_date > l.snapshot_date
        ) AS later
    FROM silver_loans l
    WHERE mob = 6 AND (dpd IS NULL OR dpd < 30)
)
SELECT
    snapshot_date,
    count(*) AS good_labels,
    count(*) FILTER (dpd IS NULL) AS unknown_dpd,
    count(*) FILTER (dpd BETWEEN 1 AND 29) AS just_short,
    count(*) FILTER (earlier) AS defaulted_before,
    count(*) FILTER (later) AS defaulted_after
FROM good
GROUP BY snapshot_date
