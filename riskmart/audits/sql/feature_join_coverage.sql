-- Per month, the loan rows that find each customer feed, and the size of the feature store.
WITH matches AS (
    SELECT
        snapshot_date,
        EXISTS (
            SELECT 1 FROM silver_attributes c
            WHERE c.customer_id = l.customer_id AND c.snapshot_date = l.snapshot_date
        ) AS attributes,
        EXISTS (
            SELECT 1 FROM silver_financials c
            WHERE c.customer_id = l.customer_id AND c.snapshot_date = l.snapshot_date
        ) AS financials,
        EXISTS (
            SELECT 1 FROM silver_clickstream c
            WHERE c.customer_id = l.customer_id AND c.snapshot_date = l.snapshot_date
        ) AS clickstream
    FROM silver_loans l
)
SELECT
    s.snapshot_date,
    count(m.snapshot_date) AS loan_rows,
    count(*) FILTER (attributes) AS with_attributes,
    count(*) FILTER (financials) AS with_financials,
    count(*) FILTER (clickstream) AS with_clickstream,
    count(*) FILTER (attributes AND financials AND clickstream) AS with_all,
    (SELECT count(*) FROM feature_store f WHERE f.snapshot_date = s.snapshot_date)
        AS feature_store_rows
FROM snapshots s
LEFT JOIN matches m ON m.snapshot_date = s.snapshot_date
GROUP BY s.snapshot_date
