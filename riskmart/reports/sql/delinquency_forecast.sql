-- The latest month's loans, moved twelve times by the pooled roll rates.
WITH RECURSIVE buckets(bucket) AS (
    VALUES ('current'), ('1-29'), ('30-59'), ('60-89'), ('90+'), ('unknown'), ('gone')
), steps AS MATERIALIZED (
    SELECT bucket, coalesce(to_bucket, bucket) AS target, coalesce(chance, 1) AS chance
    FROM buckets
    LEFT JOIN bucket_transitions ON from_bucket = bucket
), book(months_ahead, bucket, loans) AS (
    SELECT 0, bucket, count(*)::DOUBLE
    FROM loan_states
    WHERE snapshot_date = DATE '2024-12-01'
    GROUP BY bucket
    UNION ALL
    SELECT months_ahead + 1, target, sum(loans * chance)
    FROM book
    JOIN steps USING (bucket)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT months_ahead, bucket, coalesce(loans, 0) AS expected_loans
FROM (SELECT CAST(unnest(range(13)) AS INTEGER) AS months_ahead, bucket FROM buckets)
LEFT JOIN book USING (months_ahead, bucket)
