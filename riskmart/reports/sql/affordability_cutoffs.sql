-- For each approval target, the exact cutoff and the defaults on either side of it.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY measure ORDER BY value) AS k,
        count(*) OVER (PARTITION BY measure) AS n
    FROM (
        UNPIVOT (SELECT label, debt_to_income, emi_to_income FROM training_table)
        ON debt_to_income, emi_to_income INTO NAME measure VALUE value
    )
), cutoffs AS (
    SELECT measure, CAST(percent AS INTEGER) AS target_percent, value AS cutoff
    FROM ranked
    JOIN generate_series(5, 100, 5) AS targets(percent) ON k = (percent * n + 99) // 100
)
SELECT
    cutoffs.*,
    count(*) FILTER (value <= cutoff) AS approved,
    count(*) FILTER (value <= cutoff AND label = 1) AS approved_defaults,
    count(*) FILTER (value > cutoff AND label = 1) AS declined_defaults,
    approved_defaults / approved AS default_rate
FROM cutoffs
JOIN ranked USING (measure)
GROUP BY cutoffs.measure, target_percent, cutoff
