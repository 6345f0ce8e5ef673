-- Each feed's rows per month against the median of the three months before.
WITH landed(feed, snapshot_date) AS (
    SELECT 'loan_daily', snapshot_date FROM bronze_loans
    UNION ALL SELECT 'attributes', snapshot_date FROM bronze_attributes
    UNION ALL SELECT 'financials', snapshot_date FROM bronze_financials
    UNION ALL SELECT 'clickstream', snapshot_date FROM bronze_clickstream
), months AS (
    SELECT unnest(['loan_daily', 'attributes', 'financials', 'clickstream']) AS feed, snapshot_date
    FROM snapshots
), counts AS (
    SELECT months.feed, months.snapshot_date, count(landed.feed) AS row_count
    FROM months
    LEFT JOIN landed ON landed.feed = months.feed AND landed.snapshot_date = months.snapshot_date
    GROUP BY ALL
), compared AS (
    SELECT this.*, median(earlier.row_count::DOUBLE) AS usual_rows
    FROM counts this
    LEFT JOIN counts earlier
        ON earlier.feed = this.feed
        AND datediff('month', earlier.snapshot_date, this.snapshot_date) BETWEEN 1 AND 3
    GROUP BY ALL
)
SELECT
    *,
    (row_count - usual_rows) / nullif(usual_rows, 0) AS change,
    CASE
        WHEN row_count = 0 THEN 'empty'
        WHEN usual_rows IS NULL THEN 'no_history'
        WHEN abs(row_count - usual_rows) <= usual_rows * 0.3::DOUBLE THEN 'ok'
        WHEN row_count > usual_rows THEN 'surge'
        ELSE 'drop'
    END AS verdict
FROM compared
