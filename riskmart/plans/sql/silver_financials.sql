-- The cleaned financials, with their columns in the order of the feed.
SELECT
    customer_id, annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card,
    interest_rate, num_of_loan, type_of_loan, delay_from_due_date, num_of_delayed_payment,
    changed_credit_limit, num_credit_inquiries, credit_mix, outstanding_debt,
    credit_utilization_ratio, credit_history_age, payment_of_min_amount, total_emi_per_month,
    amount_invested_monthly, payment_behaviour, monthly_balance, snapshot_date
FROM checked_financials
