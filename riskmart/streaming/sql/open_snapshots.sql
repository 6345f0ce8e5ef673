-- Every first of the month from the start of the standard history on.
SELECT CAST(day AS DATE) AS snapshot_date
FROM generate_series(DATE '2023-01-01', DATE '9999-12-01', INTERVAL 1 MONTH) AS days(day)
