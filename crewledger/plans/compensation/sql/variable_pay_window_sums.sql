-- uses: variable_pay_cells
SELECT login, coalesce(COLUMNS('.*_sum_.*'), 0)::DECIMAL(18,2) AS '\0'
FROM (SELECT login, measure || '_' || suffix AS cell, total FROM variable_pay_cells)
PIVOT (sum(total) FOR cell IN (
    'bonus_eff_sum_01', 'bonus_eff_sum_1', 'bonus_eff_sum_2', 'bonus_eff_sum_3', 'bonus_eff_sum_4',
    'piecerate_eff_sum_01', 'piecerate_eff_sum_1', 'piecerate_eff_sum_2', 'piecerate_eff_sum_3', 'piecerate_eff_sum_4',
    'other_eff_sum_01', 'other_eff_sum_1', 'other_eff_sum_2', 'other_eff_sum_3', 'other_eff_sum_4',
    'bonus_cal_sum_01', 'bonus_cal_sum_1', 'bonus_cal_sum_2', 'bonus_cal_sum_3', 'bonus_cal_sum_4',
    'piecerate_cal_sum_01', 'piecerate_cal_sum_1', 'piecerate_cal_sum_2', 'piecerate_cal_sum_3', 'piecerate_cal_sum_4',
    'other_cal_sum_01', 'other_cal_sum_1', 'other_cal_sum_2', 'other_cal_sum_3', 'other_cal_sum_4'
))
