-- The debtors' shares of each month's balance, with every loan counted once.
WITH loans AS (
    SELECT snapshot_date, min(customer_id) AS customer_id, max(balance)::DOUBLE AS balance
    FROM silver_loans
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id, snapshot_date
), shares AS (
    SELECT snapshot_date, sum(balance) AS debt, debt / sum(debt) OVER (PARTITION BY snapshot_date) AS share
    FROM loans
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, snapshot_date
    HAVING debt > 0
), books AS (
    SELECT snapshot_date, sum(balance) AS book FROM loans GROUP BY snapshot_date
)
SELECT
    snapshot_date,
    count(share) AS customers,
    coalesce(sum(debt), 0) AS balance,
    max(share) AS largest_share,
    sum(share * share) AS hhi,
    1 / hhi AS effective_customers,
    coalesce(any_value(book), 0) AS book_balance,
    any_value(unidentified) AS unidentified
FROM unidentified_balances
LEFT JOIN books USING (snapshot_date)
LEFT JOIN shares USING (snapshot_date)
GROUP BY snapshot_date
