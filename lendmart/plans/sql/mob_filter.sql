-- The silver ledger at six months on book.
SELECT * FROM silver_loans WHERE mob = 6
