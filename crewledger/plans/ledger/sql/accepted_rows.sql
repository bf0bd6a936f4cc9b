-- uses: screened_rows
SELECT * EXCLUDE (reject_reason) FROM screened_rows WHERE reject_reason IS NULL
