-- Every loan row with its customer's latest records until then; the most used columns.
WITH dated AS (
    SELECT
        l.*,
        (SELECT max(a.snapshot_date) FROM attribute_features a
         WHERE a.customer_id = l.customer_id AND a.snapshot_date <= l.snapshot_date) AS attributes_date,
        (SELECT max(f.snapshot_date) FROM financial_features f
         WHERE f.customer_id = l.customer_id AND f.snapshot_date <= l.snapshot_date) AS financials_date,
        (SELECT max(c.snapshot_date) FROM clickstream_features c
         WHERE c.customer_id = l.customer_id AND c.snapshot_date <= l.snapshot_date) AS clickstream_date
    FROM loan_features l
)
SELECT
    l.customer_id, l.snapshot_date, loan_id, balance, mob, installments_missed, first_missed_date,
    dpd, repayment_ratio, is_overdue, age, occupation, age_group, annual_income, interest_rate,
    type_of_loan, delay_from_due_date, num_of_delayed_payment, num_credit_inquiries,
    debt_to_income, emi_to_income, credit_mix_score, has_payday_loan, has_student_loan,
    has_mortgage, clickstream_total, attributes_date, financials_date, clickstream_date
FROM dated l
LEFT JOIN attribute_features a ON a.customer_id = l.customer_id AND a.snapshot_date = attributes_date
LEFT JOIN financial_features f ON f.customer_id = l.customer_id AND f.snapshot_date = financials_date
LEFT JOIN clickstream_features c ON c.customer_id = l.customer_id AND c.snapshot_date = clickstream_date
