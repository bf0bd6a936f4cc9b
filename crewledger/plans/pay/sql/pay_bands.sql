-- uses: salary_points
SELECT job_id, grade_id, currency_id, count(*) AS points, quantile_cont(full_time_salary, 0.25) AS p25,
       quantile_cont(full_time_salary, 0.5) AS p50, quantile_cont(full_time_salary, 0.75) AS p75
FROM salary_points
GROUP BY ALL
