-- Each different label once.
SELECT DISTINCT * FROM gold_label_store
