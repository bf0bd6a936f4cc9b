-- uses: clock
SELECT * FROM salary_details WHERE (SELECT report_date FROM clock) BETWEEN from_day_dt AND to_day_dt
