-- Customers with ten labelled loans or more, each set against the others' rate of its month.
WITH loans AS (
    SELECT snapshot_date, min(customer_id) AS customer_id, max(label) AS label
    FROM label_store
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id, snapshot_date
), rated AS (
    SELECT
        customer_id,
        label,
        (sum(label) OVER book - sum(label) OVER own)
            / nullif(count(*) OVER book - count(*) OVER own, 0) AS rate
    FROM loans
    WINDOW book AS (PARTITION BY snapshot_date), own AS (PARTITION BY snapshot_date, customer_id)
)
SELECT
    customer_id,
    count(*) AS row_count,
    CAST(sum(label) AS BIGINT) AS defaults,
    avg(label) AS default_rate,
    sum(rate) AS expected_defaults,
    sum(label - rate) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
FROM rated
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) >= 10
