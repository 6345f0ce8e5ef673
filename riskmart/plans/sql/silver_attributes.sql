-- Attributes without personal data, impossible ages and placeholders.
SELECT * REPLACE (
    if(age BETWEEN 18 AND 100, age, NULL) AS age,
    nullif(occupation, '_______') AS occupation
)
FROM typed_attributes
