-- Whether each loan is 60 days past due in its sixth month.
SELECT loan_id, customer_id, if(dpd >= 60, 1, 0) AS label, '60dpd_6mob' AS label_def, snapshot_date
FROM silver_loans
WHERE mob = 6
