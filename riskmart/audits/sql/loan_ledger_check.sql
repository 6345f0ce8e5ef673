-- Breaks in each loan's history.
WITH versions AS (
    SELECT *, count(*) OVER (PARTITION BY loan_id, snapshot_date) AS n
    FROM (SELECT DISTINCT * FROM silver_loans WHERE loan_id IS NOT NULL)
), steps AS (
    SELECT
        now.loan_id,
        now.snapshot_date,
        now.mob::BIGINT - earlier.mob AS mob_step,
        earlier.balance::DOUBLE - now.paid_amt::DOUBLE - now.balance::DOUBLE AS unexplained
    FROM versions now
    JOIN versions earlier
        ON earlier.loan_id = now.loan_id
        AND earlier.snapshot_date = CAST(now.snapshot_date - INTERVAL 1 MONTH AS DATE)
    WHERE now.n = 1 AND earlier.n = 1
)
SELECT loan_id, snapshot_date, 'conflict' AS issue FROM versions WHERE n > 1
UNION
SELECT loan_id, snapshot_date, 'gap'
FROM versions now
WHERE (
    SELECT max(snapshot_date) FROM versions earlier
    WHERE earlier.loan_id = now.loan_id AND earlier.snapshot_date < now.snapshot_date
) < now.snapshot_date - INTERVAL 1 MONTH
UNION
SELECT loan_id, snapshot_date, 'mob_step' FROM steps WHERE mob_step <> 1
UNION
SELECT loan_id, snapshot_date, 'balance' FROM steps WHERE abs(unexplained) > 0.05::DOUBLE
