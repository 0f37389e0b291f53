-- The cleaning rules, with the records of the CSV files in place of the raw table.
WITH raw_claims AS ${landed_claims}
SELECT * FROM ${clean_claims}
