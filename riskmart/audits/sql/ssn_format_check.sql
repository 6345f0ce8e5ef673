-- Valid, malformed and missing social security numbers per snapshot.
SELECT
    snapshot_date,
    count(*) FILTER (regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}')) AS valid,
    count(ssn) - valid AS malformed,
    count(a.snapshot_date) - count(ssn) AS missing
FROM snapshots
LEFT JOIN bronze_attributes a USING (snapshot_date)
GROUP BY snapshot_date
