-- Every delivered row by the first reason that applies to it.
WITH judged AS (
    SELECT
        feed,
        CASE
            WHEN day IS NULL THEN 'no_date'
            WHEN day NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' THEN 'outside_range'
            WHEN midnight IS NULL OR day(day) <> 1 THEN 'not_month_start'
            ELSE 'ingested'
        END AS outcome
    FROM delivered_dates
)
SELECT feed, outcome, count(judged.feed) AS row_count
FROM (
    SELECT feed, unnest(['no_date', 'outside_range', 'not_month_start', 'ingested']) AS outcome
    FROM (SELECT DISTINCT feed FROM feed_columns)
)
LEFT JOIN judged USING (feed, outcome)
GROUP BY ALL
