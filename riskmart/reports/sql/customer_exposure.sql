-- Each customer's loans of a month against that month's income.
WITH held AS (
    SELECT
        customer_id,
        snapshot_date,
        count(DISTINCT loan_id) AS loans,
        sum(balance::DOUBLE) AS balance,
        sum(overdue_amt::DOUBLE) AS overdue_amt,
        max(dpd) AS worst_dpd
    FROM silver_loans
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), incomes AS (
    SELECT customer_id, snapshot_date, max(annual_income) AS annual_income
    FROM silver_financials
    GROUP BY ALL
)
SELECT *, if(annual_income > 0, balance / annual_income::DOUBLE, NULL) AS balance_to_income
FROM held
LEFT JOIN incomes USING (customer_id, snapshot_date)
