-- The silver keys with several rows, and how many of those rows differ.
SELECT * FROM (
    SELECT 'loan_daily', loan_id, snapshot_date, count(*), count(DISTINCT t)
    FROM silver_loans t GROUP BY ALL
    UNION ALL
    SELECT 'attributes', customer_id, snapshot_date, count(*), count(DISTINCT t)
    FROM silver_attributes t GROUP BY ALL
    UNION ALL
    SELECT 'financials', customer_id, snapshot_date, count(*), count(DISTINCT t)
    FROM silver_financials t GROUP BY ALL
    UNION ALL
    SELECT 'clickstream', customer_id, snapshot_date, count(*), count(DISTINCT t)
    FROM silver_clickstream t GROUP BY ALL
) AS keys(feed, entity_id, snapshot_date, row_count, versions)
WHERE entity_id IS NOT NULL AND row_count > 1
