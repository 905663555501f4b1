-- SSNs before and after validation.
SELECT customer_id, snapshot_date, raw.ssn AS raw_ssn, ssn
FROM traced_attributes
