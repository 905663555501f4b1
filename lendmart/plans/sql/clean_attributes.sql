-- The attributes feed, of any date, by the rules of silver.
SELECT * EXCLUDE (raw) FROM traced_attributes
