-- Each month's balances set against those of the same loans one month before.
WITH carried AS (
    SELECT loan_id, CAST(snapshot_date + INTERVAL 1 MONTH AS DATE) AS snapshot_date, max_balance AS was
    FROM loan_states
), present AS (
    SELECT
        loan_id,
        snapshot_date,
        max_balance AS now,
        snapshot_date = min(snapshot_date) OVER (PARTITION BY loan_id) AS first_seen
    FROM loan_states
), both_months AS (
    SELECT * FROM carried FULL JOIN present USING (loan_id, snapshot_date)
)
SELECT
    snapshot_date,
    coalesce(sum(was), 0) AS opening,
    coalesce(sum(now) FILTER (first_seen), 0) AS new,
    coalesce(sum(now) FILTER (was IS NULL AND NOT first_seen), 0) AS returned,
    coalesce(sum(now - was) FILTER (now > was), 0) AS raised,
    coalesce(sum(was - now) FILTER (now < was), 0) AS repaid,
    coalesce(sum(was) FILTER (now IS NULL), 0) AS gone,
    coalesce(sum(now), 0) AS closing,
    coalesce(any_value(unidentified), 0) AS unidentified
FROM snapshots
LEFT JOIN both_months USING (snapshot_date)
LEFT JOIN unidentified_balances USING (snapshot_date)
WHERE snapshot_date > DATE '2023-01-01'
GROUP BY snapshot_date
