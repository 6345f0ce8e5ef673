-- Per month, the loan rows by the age of their customer's latest financial record.
WITH ages AS (
    SELECT
        snapshot_date,
        datediff('month', (
            SELECT max(f.snapshot_date) FROM silver_financials f
            WHERE f.customer_id = l.customer_id AND f.snapshot_date <= l.snapshot_date
        ), snapshot_date) AS age
    FROM silver_loans l
)
SELECT
    snapshot_date,
    count(*) AS loan_rows,
    count(*) FILTER (age = 0) AS same_month,
    count(*) FILTER (age BETWEEN 1 AND 6) AS recent,
    count(*) FILTER (age > 6) AS stale,
    count(*) FILTER (age IS NULL) AS never,
    avg(age) AS mean_age
FROM ages
GROUP BY snapshot_date
