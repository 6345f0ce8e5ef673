-- The latest cleaned correction of each customer and month.
-- using bronze_corrections as bronze_financials
SELECT * EXCLUDE (received_at)
FROM checked_financials
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, snapshot_date ORDER BY received_at DESC, correction_id DESC
) = 1
