-- The standard history and the month after it.
SELECT CAST(day AS DATE) AS snapshot_date
FROM generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS days(day)
