-- Financials from all origins, of any date, by the rules of silver.
SELECT * EXCLUDE (raw) FROM traced_financials
