-- The default rate of each month, and of the three months that end with it.
WITH months AS (
    SELECT snapshot_date, count(label) AS labels, count(*) FILTER (label = 1) AS defaults
    FROM snapshots
    LEFT JOIN label_store USING (snapshot_date)
    GROUP BY snapshot_date
)
SELECT
    *,
    defaults / nullif(labels, 0) AS default_rate,
    sum(defaults) OVER quarter / nullif(sum(labels) OVER quarter, 0) AS trailing_rate
FROM months
WINDOW quarter AS (ORDER BY snapshot_date ROWS 2 PRECEDING)
