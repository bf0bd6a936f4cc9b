SELECT *,
       lag(period_name) OVER (ORDER BY period_year, period_num, period_name) AS prev_period_name,
       strftime(start_date, '%Y%m')::INT AS mth_id,
       strftime(start_date, '%B %Y') AS mth_desc_us,
       start_date AS mth_start_dt,
       last_day(start_date) AS mth_end_dt,
       year(start_date)::INT AS year_id
FROM gl_periods
WHERE period_set_name = 'Бухгалтерский' AND adjustment_period_flag = 'N' AND day(start_date) = 1
