-- uses: compensation_report, total_income, vesting_cells, window_months, windows_of_run_dates
WITH lines AS (
    SELECT login, basis, year_nr, component, NULL AS vest_legal_entity_name, amount
    FROM total_income UNPIVOT (amount FOR component IN (salary, bonus, piecerate, other, signup, signup2, retention))
    UNION ALL
    SELECT login, basis, year_nr, 'vest', vest_legal_entity_name, total
    FROM vesting_cells JOIN (SELECT DISTINCT basis, year_nr, suffix FROM window_months) USING (suffix)
), entries AS (
    SELECT DISTINCT login, 'jobs' AS section, assignment_id, assignment_number, asg_legal_entity_name, asg_job_name,
           asg_contract_number, main_asg_flag, asg_salary, asg_currency, asg_rate
    FROM compensation_report
    UNION ALL BY NAME
    SELECT login, 'pay' AS section, basis, year_nr, window_start, window_end, component, vest_legal_entity_name, amount
    FROM lines JOIN windows_of_run_dates USING (basis, year_nr)
    WHERE amount <> 0
)
SELECT * FROM (SELECT DISTINCT login, main_currency FROM total_income) JOIN entries USING (login)
