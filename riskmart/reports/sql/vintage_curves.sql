-- Per starting month and age, the loans in default now and ever so far.
WITH seen AS (
    SELECT CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, loan_id, mob, dpd
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND loan_start_date IS NOT NULL
), counts AS (
    SELECT
        vintage,
        point.mob,
        count(DISTINCT loan_id) FILTER (seen.mob = point.mob) AS loans,
        count(DISTINCT loan_id) FILTER (seen.mob = point.mob AND dpd >= 30) AS bad_loans,
        count(DISTINCT loan_id) FILTER (seen.mob <= point.mob AND dpd >= 30) AS ever_bad_loans,
        count(DISTINCT loan_id) AS vintage_loans
    FROM (SELECT DISTINCT vintage, mob FROM seen) point
    JOIN seen USING (vintage)
    GROUP BY vintage, point.mob
)
SELECT *, bad_loans / loans AS bad_rate, ever_bad_loans / vintage_loans AS cumulative_bad_rate
FROM counts
