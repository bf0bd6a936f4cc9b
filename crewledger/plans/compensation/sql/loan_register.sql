-- uses: clock, active_population, latest_balances
WITH kinds AS (
    SELECT l.*, loan_contr_day_dt AS made_on,
           CASE WHEN meaning = 'Retention' THEN 'retention'
                WHEN meaning = 'Sign up (2 года)' AND additional_agreement_day_dt IS NOT NULL THEN 'signup2'
                WHEN meaning IN ('Sign up', 'Sign up (2 года)') THEN 'signup' END AS kind
    FROM loans l JOIN lookups ON lookup_type = 'LOAN_TYPE' AND lookup_id = loan_type_id
)
SELECT login, loan_id, assignment_id, kind,
       (CASE WHEN kind <> 'signup2' THEN made_on
             WHEN made_on = last_day(made_on) THEN last_day(made_on + INTERVAL 1 YEAR)
             ELSE made_on + INTERVAL 1 YEAR END)::DATE AS income_date,
       loan_amount, currency_id, balance, round((made_on - hire_date) / 365, 1)::DECIMAL(6,1) AS tenure_years,
       d.meaning AS department, g.meaning AS grade
FROM kinds
JOIN latest_balances USING (loan_id)
JOIN assignments USING (person_id, assignment_id)
JOIN lookups d ON d.lookup_type = 'DEPARTMENT' AND d.lookup_id = department_id
LEFT JOIN lookups g ON g.lookup_type = 'GRADE' AND g.lookup_id = grade_id
WHERE kind IS NOT NULL AND made_on >= (SELECT horizon_start FROM clock)
  AND (SELECT run_date FROM clock) BETWEEN effective_start_date AND effective_end_date
  AND login IN (SELECT login FROM active_population)
  AND irc_flag = 0 AND people_group_id BETWEEN 10 AND 12 AND assignment_status_name <> 'Назнач. прекращ.'
  AND legal_entity_id IN (SELECT lookup_id FROM lookups WHERE lookup_type = 'LEGAL_ENTITY')
  AND business_group_id IN (SELECT lookup_id FROM lookups WHERE lookup_type = 'BUSINESS_GROUP')
