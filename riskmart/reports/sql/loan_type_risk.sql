-- The default rate of the rows that list each kind of loan.
SELECT
    loan_type,
    count(*) AS row_count,
    count(*) FILTER (label = 1) AS defaults,
    defaults / row_count AS default_rate,
    default_rate / nullif((SELECT avg(label) FROM training_table), 0) AS lift
FROM (
    SELECT
        label,
        unnest(list_distinct([trim(piece, ' ') FOR piece IN split(type_of_loan, ',')])) AS loan_type
    FROM training_table
)
WHERE loan_type <> ''
GROUP BY loan_type
