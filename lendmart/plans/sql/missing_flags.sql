-- SSNs and occupations with their flags.
SELECT customer_id, snapshot_date, raw.ssn AS raw_ssn, raw.occupation AS raw_occupation, no_ssn, no_occupation
FROM traced_attributes
