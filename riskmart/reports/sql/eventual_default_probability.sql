-- The chance of reaching 90+ from each bucket, summed over paths of up to 1,000 months.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT * FROM bucket_transitions WHERE from_bucket <> '90+'
), arriving(months, bucket, chance) AS (
    SELECT 0, '90+', 1::DOUBLE
    UNION ALL
    SELECT months + 1, from_bucket, sum(steps.chance * arriving.chance)
    FROM arriving
    JOIN steps ON to_bucket = bucket
    WHERE months < 1000
    GROUP BY ALL
)
SELECT
    from_bucket AS bucket,
    CAST(sum(moves) AS BIGINT) AS moves,
    (SELECT coalesce(sum(chance), 0) FROM arriving WHERE arriving.bucket = from_bucket)
        AS default_probability
FROM steps
GROUP BY from_bucket
