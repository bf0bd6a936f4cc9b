-- uses: vesting_cells
WITH cells AS (
    SELECT *, 'vest_le' AS measure FROM vesting_cells
    UNION ALL
    SELECT login, issuer.vest_legal_entity_name, suffix, total, 'vest'
    FROM (SELECT DISTINCT login, vest_legal_entity_name FROM vesting_cells) issuer JOIN vesting_cells USING (login)
)
SELECT login, vest_legal_entity_name, coalesce(COLUMNS('.*_sum_.*'), 0)::DECIMAL(18,2) AS '\0'
FROM (SELECT login, vest_legal_entity_name, measure || '_' || suffix AS cell, total FROM cells)
PIVOT (sum(total) FOR cell IN (
    'vest_le_eff_sum_01', 'vest_le_eff_sum_1', 'vest_le_eff_sum_2', 'vest_le_eff_sum_3', 'vest_le_eff_sum_4',
    'vest_le_cal_sum_01', 'vest_le_cal_sum_1', 'vest_le_cal_sum_2', 'vest_le_cal_sum_3', 'vest_le_cal_sum_4',
    'vest_eff_sum_01', 'vest_eff_sum_1', 'vest_eff_sum_2', 'vest_eff_sum_3', 'vest_eff_sum_4',
    'vest_cal_sum_01', 'vest_cal_sum_1', 'vest_cal_sum_2', 'vest_cal_sum_3', 'vest_cal_sum_4'
))
