-- Each borrower and month, described by that borrower's rows of earlier months.
WITH months AS (
    SELECT DISTINCT customer_id, snapshot_date FROM silver_loans WHERE customer_id IS NOT NULL
), earlier AS (
    SELECT m.*, l.* EXCLUDE (customer_id, snapshot_date), datediff('month', l.snapshot_date, m.snapshot_date) AS ago
    FROM months m
    LEFT JOIN silver_loans l ON l.customer_id = m.customer_id AND l.snapshot_date < m.snapshot_date
), activity AS (
    SELECT m.customer_id, m.snapshot_date, avg(clickstream_total) AS mean_total
    FROM months m
    JOIN clickstream_features c ON c.customer_id = m.customer_id
    WHERE datediff('month', c.snapshot_date, m.snapshot_date) BETWEEN 1 AND 6
    GROUP BY ALL
)
SELECT
    customer_id,
    snapshot_date,
    count(DISTINCT loan_id) AS earlier_loans,
    count(DISTINCT loan_id) FILTER (dpd >= 30) AS defaulted_loans,
    CAST(min(ago) FILTER (overdue_amt > 0) AS INT) AS months_since_overdue,
    max(dpd) FILTER (ago <= 6) AS recent_max_dpd,
    if(
        sum(due_amt::DOUBLE) FILTER (ago <= 6) > 0,
        sum(paid_amt::DOUBLE) FILTER (ago <= 6) / sum(due_amt::DOUBLE) FILTER (ago <= 6),
        NULL
    ) AS recent_repayment_ratio,
    any_value(mean_total) AS recent_clickstream_mean
FROM earlier
LEFT JOIN activity USING (customer_id, snapshot_date)
GROUP BY customer_id, snapshot_date
