-- uses: active_population, main_assignment_profiles, salary_cells, variable_pay_cells, loan_cells, vesting_cells
WITH cells AS (
    FROM salary_cells UNION ALL FROM variable_pay_cells UNION ALL FROM loan_cells
    UNION ALL SELECT login, 'vest', suffix, total FROM vesting_cells
), slots AS (
    SELECT login, basis, year_nr, basis || '_sum_' || if(year_nr = 0, '01', year_nr::VARCHAR) AS suffix
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS year_nr
          FROM (SELECT login, unnest(['eff', 'cal']) AS basis FROM active_population))
)
SELECT login, basis, year_nr, main_currency,
       coalesce(sum(total) FILTER (measure = 'salary'), 0)::DECIMAL(18,2) AS salary,
       coalesce(sum(total) FILTER (measure = 'bonus'), 0)::DECIMAL(18,2) AS bonus,
       coalesce(sum(total) FILTER (measure = 'piecerate'), 0)::DECIMAL(18,2) AS piecerate,
       coalesce(sum(total) FILTER (measure = 'other'), 0)::DECIMAL(18,2) AS other,
       coalesce(sum(total) FILTER (measure = 'signup'), 0)::DECIMAL(18,2) AS signup,
       coalesce(sum(total) FILTER (measure = 'signup2'), 0)::DECIMAL(18,2) AS signup2,
       coalesce(sum(total) FILTER (measure = 'retention'), 0)::DECIMAL(18,2) AS retention,
       coalesce(sum(total) FILTER (measure = 'vest'), 0)::DECIMAL(18,2) AS vest,
       coalesce(sum(total), 0)::DECIMAL(18,2) AS income
FROM slots
LEFT JOIN cells USING (login, suffix)
LEFT JOIN (SELECT login, min(main_currency) AS main_currency FROM main_assignment_profiles GROUP BY login) USING (login)
GROUP BY login, basis, year_nr, main_currency
