-- Each request's status, and what a sound one would ingest.
WITH judged AS (
    SELECT
        request_id,
        source_name,
        CASE
            WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
            WHEN source_name IN ('loan_daily', 'attributes', 'financials', 'clickstream') THEN 'ok'
            ELSE 'unknown_source'
        END AS status
    FROM dated_requests
)
SELECT
    request_id,
    status,
    if(status = 'ok', CAST(count(DISTINCT snapshot_date) AS INTEGER), NULL) AS "snapshots",
    if(status = 'ok', count(feed), NULL) AS row_count
FROM judged
LEFT JOIN month_spine USING (request_id)
LEFT JOIN delivered_dates ON feed = source_name AND midnight = snapshot_date
GROUP BY request_id, status
