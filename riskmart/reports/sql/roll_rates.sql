-- How many loans move from each bucket to each other one in the next month.
SELECT *, loans / sum(loans) OVER (PARTITION BY snapshot_date, from_bucket) AS roll_rate
FROM (
    SELECT
        now.snapshot_date,
        now.bucket AS from_bucket,
        coalesce(later.bucket, 'gone') AS to_bucket,
        count(*) AS loans
    FROM loan_states now
    LEFT JOIN loan_states later
        ON later.loan_id = now.loan_id
        AND later.snapshot_date = CAST(now.snapshot_date + INTERVAL 1 MONTH AS DATE)
    WHERE now.snapshot_date < DATE '2024-12-01'
    GROUP BY ALL
)
