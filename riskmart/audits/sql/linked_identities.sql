-- Customers connected through shared social security numbers, by following every link.
WITH RECURSIVE claims AS (
    SELECT DISTINCT trim(customer_id, ' ') AS customer_id, ssn
    FROM bronze_attributes
    WHERE customer_id IS NOT NULL
        AND regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}')
        AND ssn <> '000-00-0000'
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM claims
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached
    JOIN claims a ON a.customer_id = reached.other
    JOIN claims b ON b.ssn = a.ssn
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
HAVING group_size > 1
