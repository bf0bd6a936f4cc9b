-- uses: loan_register, latest_balances
SELECT CASE WHEN loan_id IN (SELECT loan_id FROM loan_register) THEN 'registered'
            WHEN loan_contr_day_dt IS NULL OR loan_contr_day_dt < DATE '2021-07-01' THEN 'before_horizon'
            WHEN meaning IS NULL OR meaning NOT IN ('Sign up', 'Sign up (2 года)', 'Retention') THEN 'other_type'
            WHEN loan_id NOT IN (SELECT loan_id FROM latest_balances) THEN 'no_balance'
            ELSE 'no_borrower' END AS outcome,
       currency_id, count(*) AS loan_count, coalesce(sum(loan_amount), 0)::DECIMAL(28,2) AS amount
FROM loans LEFT JOIN lookups ON lookup_type = 'LOAN_TYPE' AND lookup_id = loan_type_id
GROUP BY 1, 2
