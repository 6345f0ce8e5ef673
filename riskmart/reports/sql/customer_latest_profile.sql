-- Each customer's latest known value of every profile column.
SELECT
    customer_id,
    max(snapshot_date) AS last_seen,
    any_value(age ORDER BY snapshot_date DESC, age DESC) AS age,
    any_value(occupation ORDER BY snapshot_date DESC, occupation DESC) AS occupation,
    any_value(annual_income ORDER BY snapshot_date DESC, annual_income DESC) AS annual_income,
    any_value(outstanding_debt ORDER BY snapshot_date DESC, outstanding_debt DESC) AS outstanding_debt,
    any_value(credit_mix ORDER BY snapshot_date DESC, credit_mix DESC) AS credit_mix
FROM (SELECT * FROM silver_attributes UNION ALL BY NAME SELECT * FROM silver_financials)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
