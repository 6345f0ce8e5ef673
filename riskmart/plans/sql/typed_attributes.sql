-- Attributes read as their types, before any rule.
SELECT
    trim(customer_id, ' ') AS customer_id,
    TRY_CAST(regexp_extract(
        age,
        '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$', 1
    ) AS INTEGER) AS age,
    occupation,
    snapshot_date
FROM bronze_attributes
