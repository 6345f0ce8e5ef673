-- The latest book by bucket, with its chance of reaching 90+ within 12 or 1,000 months.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT * FROM bucket_transitions WHERE from_bucket <> '90+'
), arriving(months, bucket, chance) AS (
    SELECT 0, '90+', 1::DOUBLE
    UNION ALL
    SELECT months + 1, from_bucket, sum(steps.chance * arriving.chance)
    FROM arriving
    JOIN steps ON to_bucket = bucket
    WHERE months < 1000
    GROUP BY ALL
), latest AS (
    SELECT bucket, loan_id, max_balance, 0::DOUBLE AS left_out FROM loan_states
    WHERE snapshot_date = DATE '2024-12-01'
    UNION ALL
    SELECT
        CASE
            WHEN dpd IS NULL THEN 'unknown'
            WHEN dpd = 0 THEN 'current'
            WHEN dpd < 30 THEN '1-29'
            WHEN dpd < 60 THEN '30-59'
            WHEN dpd < 90 THEN '60-89'
            ELSE '90+'
        END,
        NULL,
        0,
        balance::DOUBLE
    FROM silver_loans
    WHERE snapshot_date = DATE '2024-12-01' AND loan_id IS NULL
), book AS (
    SELECT
        bucket,
        CASE WHEN bucket IN ('current', '1-29') THEN 1 WHEN bucket = '90+' THEN 3 ELSE 2 END AS stage,
        count(loan_id) AS loans,
        sum(greatest(max_balance, 0)) AS exposure,
        sum(max_balance) AS book_balance,
        sum(left_out) AS unidentified
    FROM latest
    GROUP BY ALL
)
SELECT
    book.bucket,
    stage,
    coalesce(sum(chance), 0) AS default_probability,
    loans,
    exposure,
    0.45 * exposure * default_probability AS expected_loss,
    book_balance,
    unidentified
FROM book
LEFT JOIN arriving ON arriving.bucket = book.bucket AND (stage > 1 OR months <= 12)
GROUP BY book.bucket, stage, loans, exposure, book_balance, unidentified
