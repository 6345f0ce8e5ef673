-- One row per training row and main feature, the label included as one.
SELECT training_row, outcome, feature, value
FROM (
    SELECT
        row_number() OVER () AS training_row,
        label AS outcome,
        COLUMNS([
            'label', 'age', 'interest_rate', 'delay_from_due_date', 'num_of_delayed_payment',
            'num_credit_inquiries', 'debt_to_income', 'emi_to_income', 'credit_mix_score',
            'has_payday_loan', 'clickstream_total'
        ])::DOUBLE
    FROM training_table
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (training_row, outcome))))
