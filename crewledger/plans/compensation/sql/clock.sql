-- uses: windows_of_run_dates
SELECT DISTINCT run_date, report_date, horizon_start, horizon_end FROM windows_of_run_dates
