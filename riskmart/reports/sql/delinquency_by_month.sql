-- The bucket totals with their collection rate and share of the month's balance.
SELECT
    *,
    if(due_amt > 0, paid_amt / due_amt, NULL) AS collection_rate,
    if(sum(balance) OVER book > 0, balance / sum(balance) OVER book, NULL) AS balance_share
FROM bucket_totals
WINDOW book AS (PARTITION BY snapshot_date)
