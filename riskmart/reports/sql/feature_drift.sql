-- The population stability index of each later month against the first half year.
WITH cells AS (
    SELECT greatest(snapshot_date, DATE '2023-06-01') AS period, feature, value
    FROM (
        SELECT
            snapshot_date,
            COLUMNS([
                'annual_income', 'interest_rate', 'num_credit_inquiries', 'outstanding_debt',
                'debt_to_income', 'emi_to_income'
            ])::DOUBLE
        FROM financial_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (snapshot_date))))
), deciles AS (
    SELECT feature, [sorted[(j * len(sorted) + 9) // 10] FOR j IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM cells
        WHERE period = DATE '2023-06-01' AND value IS NOT NULL
        GROUP BY feature
    )
), shares AS (
    SELECT
        feature,
        period,
        bin,
        count(*) AS row_count,
        (count(*) FILTER (own_bin = bin) + 0.5::DOUBLE) / (count(*) + 5.5::DOUBLE) AS share
    FROM (
        SELECT
            feature,
            period,
            if(value IS NULL, 10, len([edge FOR edge IN edges IF edge < value])) AS own_bin,
            unnest(range(11)) AS bin
        FROM cells
        JOIN deciles USING (feature)
    )
    GROUP BY ALL
)
SELECT
    feature,
    s.period AS snapshot_date,
    s.row_count,
    sum((s.share - b.share) * ln(s.share / b.share)) AS psi
FROM shares s
JOIN shares b USING (feature, bin)
WHERE b.period = DATE '2023-06-01' AND s.period > b.period
GROUP BY ALL
