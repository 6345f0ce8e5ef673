-- Silver attributes with an age group.
SELECT
    *,
    CASE
        WHEN age BETWEEN 18 AND 25 THEN '18-25'
        WHEN age BETWEEN 26 AND 35 THEN '26-35'
        WHEN age BETWEEN 36 AND 50 THEN '36-50'
        WHEN age >= 51 THEN '51+'
    END AS age_group
FROM silver_attributes
