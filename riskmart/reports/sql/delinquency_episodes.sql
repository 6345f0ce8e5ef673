-- Each run of overdue months, found from the months that start one.
WITH late AS (
    SELECT
        *,
        lag(snapshot_date) OVER history IS DISTINCT FROM snapshot_date - INTERVAL 1 MONTH AS starts
    FROM loan_states
    WHERE max_overdue > 0
    WINDOW history AS (PARTITION BY loan_id ORDER BY snapshot_date)
), runs AS (
    SELECT
        loan_id,
        start_date,
        max(snapshot_date) AS end_date,
        CAST(count(*) AS INTEGER) AS months,
        max(max_overdue) AS max_overdue,
        max(max_dpd) AS max_dpd
    FROM (
        SELECT *, max(snapshot_date) FILTER (starts) OVER history AS start_date
        FROM late
        WINDOW history AS (PARTITION BY loan_id ORDER BY snapshot_date)
    )
    GROUP BY loan_id, start_date
)
SELECT
    runs.*,
    CASE
        WHEN end_date = DATE '2024-12-01' THEN 'open'
        WHEN later.loan_id IS NOT NULL THEN 'cured'
        ELSE 'gone'
    END AS outcome
FROM runs
LEFT JOIN loan_states later
    ON later.loan_id = runs.loan_id
    AND later.snapshot_date = CAST(end_date + INTERVAL 1 MONTH AS DATE)
