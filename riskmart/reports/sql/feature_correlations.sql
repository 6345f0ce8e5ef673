-- Pearson's coefficient for each two of the main features and the label.
WITH names(name) AS (
    SELECT unnest([
        'label', 'age', 'interest_rate', 'delay_from_due_date', 'num_of_delayed_payment',
        'num_credit_inquiries', 'debt_to_income', 'emi_to_income', 'credit_mix_score',
        'has_payday_loan', 'clickstream_total'
    ])
), cells AS MATERIALIZED (
    SELECT * FROM main_feature_values WHERE value IS NOT NULL
), measured AS (
    SELECT
        a.feature AS column_a,
        b.feature AS column_b,
        count(*) AS pairs,
        if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1, corr(a.value, b.value), NULL)
            AS correlation
    FROM cells a
    JOIN cells b USING (training_row)
    GROUP BY a.feature, b.feature
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(pairs, 0) AS pairs, correlation
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN measured ON measured.column_a = a.name AND measured.column_b = b.name
