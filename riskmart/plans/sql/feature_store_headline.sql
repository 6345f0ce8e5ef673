-- The feature store's most used columns.
SELECT
    customer_id, snapshot_date, loan_id, balance, mob, installments_missed, first_missed_date,
    dpd, repayment_ratio, is_overdue, age, occupation, age_group, annual_income, interest_rate,
    type_of_loan, delay_from_due_date, num_of_delayed_payment, num_credit_inquiries,
    debt_to_income, emi_to_income, credit_mix_score, has_payday_loan, has_student_loan,
    has_mortgage, clickstream_total
FROM feature_store
