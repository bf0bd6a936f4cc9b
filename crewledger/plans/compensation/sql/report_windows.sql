-- uses: accounting_months
WITH run_dates AS (SELECT DISTINCT mth_start_dt + 14 AS run_date FROM accounting_months)
SELECT * FROM ({windows_of_run_dates given run_dates})
