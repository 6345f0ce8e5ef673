-- Silver financials with affordability ratios, a credit mix score and loan type flags.
SELECT
    *,
    if(annual_income > 0, outstanding_debt::DOUBLE / annual_income::DOUBLE, NULL) AS debt_to_income,
    if(monthly_inhand_salary > 0, total_emi_per_month::DOUBLE / monthly_inhand_salary::DOUBLE, NULL)
        AS emi_to_income,
    list_position(['Bad', 'Standard', 'Good'], credit_mix) - 1 AS credit_mix_score,
    if(type_of_loan LIKE '%Payday Loan%', 1, 0) AS has_payday_loan,
    if(type_of_loan LIKE '%Student Loan%', 1, 0) AS has_student_loan,
    if(type_of_loan LIKE '%Mortgage Loan%', 1, 0) AS has_mortgage
FROM silver_financials
