-- uses: salary_cells
SELECT login, coalesce(COLUMNS('.*_sum_.*'), 0)::DECIMAL(18,2) AS '\0'
FROM (SELECT login, measure || '_' || suffix AS cell, total FROM salary_cells)
PIVOT (sum(total) FOR cell IN (
    'salary_eff_sum_01', 'salary_eff_sum_1', 'salary_eff_sum_2', 'salary_eff_sum_3', 'salary_eff_sum_4',
    'salary_cal_sum_01', 'salary_cal_sum_1', 'salary_cal_sum_2', 'salary_cal_sum_3', 'salary_cal_sum_4'
))
