-- uses: windows_of_run_dates
SELECT basis, year_nr, basis || '_sum_' || if(year_nr = 0, '01', year_nr::VARCHAR) AS suffix,
       strftime(unnest(generate_series(window_start, window_end, INTERVAL 1 MONTH)), '%Y%m')::INT AS mth_id
FROM windows_of_run_dates
