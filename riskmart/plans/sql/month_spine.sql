-- The numbered firsts of the month of each request.
SELECT
    request_id,
    CAST(day AS DATE) AS snapshot_date,
    CAST(row_number() OVER (PARTITION BY request_id ORDER BY day) AS INTEGER) AS position
FROM (
    SELECT
        request_id,
        unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH)) AS day
    FROM dated_requests
)
