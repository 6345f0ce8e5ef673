-- Financials read as their types, before any rule. Underscores in numbers are noise.
SELECT
    * EXCLUDE (
        customer_id, annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card,
        interest_rate, num_of_loan, delay_from_due_date, num_of_delayed_payment,
        changed_credit_limit, num_credit_inquiries, outstanding_debt, credit_utilization_ratio,
        total_emi_per_month, amount_invested_monthly, monthly_balance
    ),
    trim(customer_id, ' ') AS customer_id,
    TRY_CAST(regexp_extract(
        replace(COLUMNS([
            'num_bank_accounts', 'num_credit_card', 'num_of_loan',
            'delay_from_due_date', 'num_of_delayed_payment', 'num_credit_inquiries'
        ]), '_', ''),
        '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$', 1
    ) AS INTEGER),
    nullif(nullif(TRY_CAST(regexp_extract(
        replace(COLUMNS([
            'annual_income', 'monthly_inhand_salary', 'interest_rate',
            'changed_credit_limit', 'outstanding_debt', 'credit_utilization_ratio',
            'total_emi_per_month', 'amount_invested_monthly', 'monthly_balance'
        ]), '_', ''),
        '^[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$', 1
    ) AS FLOAT), 'inf'), '-inf')
FROM bronze_financials
