-- The silver financials as delivered, whatever stands in for them elsewhere.
-- using silver_financials as silver_financials
SELECT * FROM silver_financials
