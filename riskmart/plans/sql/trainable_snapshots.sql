-- Each request's label dates that have stored features from its start on, with their label counts.
SELECT
    request_id,
    m.snapshot_date AS label_date,
    f.snapshot_date AS feature_date,
    (SELECT count(*) FROM label_store l WHERE l.snapshot_date = m.snapshot_date) AS label_rows
FROM month_spine m
JOIN dated_requests USING (request_id)
JOIN snapshots f
    ON datediff('month', f.snapshot_date, m.snapshot_date) = coalesce(label_offset_months, 6)
WHERE f.snapshot_date >= start_date AND m.snapshot_date IN (SELECT snapshot_date FROM snapshots)
