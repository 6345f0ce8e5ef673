-- Nulls, distinct values and the longest value of every delivered column.
WITH cells AS (
    SELECT 'loan_daily' AS feed, * FROM loan_daily
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'attributes' AS feed, * FROM customer_attributes
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'financials' AS feed, * FROM customer_financials
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'clickstream' AS feed, * FROM customer_clickstream
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    feed,
    column_name,
    count(cells.feed) AS row_count,
    row_count - count(nullif(value, '')) AS null_count,
    count(DISTINCT nullif(value, '')) AS distinct_count,
    CAST(max(length(nullif(value, ''))) AS INTEGER) AS max_length,
    distinct_count <= 1 AS is_constant
FROM feed_columns
LEFT JOIN cells USING (feed, column_name)
GROUP BY feed, column_name
