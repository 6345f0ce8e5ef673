-- The first 20 labels, with the size of the whole store.
SELECT *, count(*) OVER () AS row_count
FROM label_store
ORDER BY snapshot_date, loan_id NULLS LAST, customer_id NULLS LAST, label
LIMIT 20
