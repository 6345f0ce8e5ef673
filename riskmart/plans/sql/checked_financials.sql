-- Typed financials without impossible values and placeholders.
SELECT * REPLACE (
    if(num_bank_accounts BETWEEN 0 AND 20, num_bank_accounts, NULL) AS num_bank_accounts,
    if(num_credit_card BETWEEN 0 AND 20, num_credit_card, NULL) AS num_credit_card,
    if(interest_rate BETWEEN 0 AND 50, interest_rate, NULL) AS interest_rate,
    if(num_of_loan BETWEEN 0 AND 20, num_of_loan, NULL) AS num_of_loan,
    coalesce(type_of_loan, 'No Loan') AS type_of_loan,
    if(num_of_delayed_payment BETWEEN 0 AND 100, num_of_delayed_payment, NULL)
        AS num_of_delayed_payment,
    if(num_credit_inquiries BETWEEN 0 AND 50, num_credit_inquiries, NULL) AS num_credit_inquiries,
    nullif(credit_mix, '_') AS credit_mix,
    nullif(payment_of_min_amount, 'NM') AS payment_of_min_amount,
    nullif(amount_invested_monthly, 10000) AS amount_invested_monthly,
    if(regexp_matches(payment_behaviour, '[!@#%]'), NULL, payment_behaviour) AS payment_behaviour,
    if(monthly_balance >= -100000, monthly_balance, NULL) AS monthly_balance
)
FROM typed_financials
