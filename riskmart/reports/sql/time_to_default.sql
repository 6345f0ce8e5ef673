-- The Kaplan-Meier curve of loans that are seen from their start.
WITH lives AS (
    SELECT min(mob) FILTER (dpd >= 30) AS default_mob, coalesce(default_mob, max(mob)) AS duration
    FROM silver_loans
    WHERE loan_id IN (SELECT loan_id FROM silver_loans WHERE mob = 0)
    GROUP BY loan_id
), points AS (
    SELECT
        duration AS mob,
        (SELECT count(*) FROM lives other WHERE other.duration >= lives.duration) AS at_risk,
        count(default_mob) AS defaults,
        count(*) - defaults AS censored
    FROM lives
    GROUP BY duration
)
SELECT *, product(1 - defaults / at_risk) OVER (ORDER BY mob) AS survival FROM points
