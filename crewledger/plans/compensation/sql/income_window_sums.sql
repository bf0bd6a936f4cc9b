-- uses: total_income
WITH cells AS (
    SELECT login, 'income' AS measure, basis || '_sum_' || if(year_nr = 0, '01', year_nr::VARCHAR) AS suffix,
           income AS total
    FROM total_income
)
SELECT login, coalesce(COLUMNS('.*_sum_.*'), 0)::DECIMAL(18,2) AS '\0'
FROM (SELECT login, measure || '_' || suffix AS cell, total FROM cells)
PIVOT (sum(total) FOR cell IN (
    'income_eff_sum_01', 'income_eff_sum_1', 'income_eff_sum_2', 'income_eff_sum_3', 'income_eff_sum_4',
    'income_cal_sum_01', 'income_cal_sum_1', 'income_cal_sum_2', 'income_cal_sum_3', 'income_cal_sum_4'
))
