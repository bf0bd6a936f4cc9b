-- uses: loan_cells
SELECT login, coalesce(COLUMNS('.*_sum_.*'), 0)::DECIMAL(18,2) AS '\0'
FROM (SELECT login, measure || '_' || suffix AS cell, total FROM loan_cells)
PIVOT (sum(total) FOR cell IN (
    'signup_eff_sum_01', 'signup_eff_sum_1', 'signup_eff_sum_2', 'signup_eff_sum_3', 'signup_eff_sum_4',
    'signup_cal_sum_01', 'signup_cal_sum_1', 'signup_cal_sum_2', 'signup_cal_sum_3', 'signup_cal_sum_4',
    'signup2_eff_sum_01', 'signup2_eff_sum_1', 'signup2_eff_sum_2', 'signup2_eff_sum_3', 'signup2_eff_sum_4',
    'signup2_cal_sum_01', 'signup2_cal_sum_1', 'signup2_cal_sum_2', 'signup2_cal_sum_3', 'signup2_cal_sum_4',
    'retention_eff_sum_01', 'retention_eff_sum_1', 'retention_eff_sum_2', 'retention_eff_sum_3', 'retention_eff_sum_4',
    'retention_cal_sum_01', 'retention_cal_sum_1', 'retention_cal_sum_2', 'retention_cal_sum_3', 'retention_cal_sum_4'
))
