-- The corrected financials, with the columns of the silver table.
-- using uncorrected_financials as silver_financials
SELECT * EXCLUDE (correction_id) FROM corrected_financials
