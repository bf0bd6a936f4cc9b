-- uses: vesting_events, loan_register, main_assignment_profiles, usable_rates
WITH needs AS (
    SELECT currency_id, main_currency, rate_type, rate_day, count(DISTINCT login) AS login_count
    FROM (SELECT login, grant_currency AS currency_id, schedule_date AS rate_day FROM vesting_events
          UNION SELECT login, currency_id, income_date FROM loan_register)
    JOIN main_assignment_profiles USING (login)
    WHERE currency_id <> main_currency
    GROUP BY ALL
)
SELECT n.currency_id AS from_currency_id, n.main_currency AS to_currency_id, n.rate_type, rate_day,
       CASE WHEN count(valid_from) = 0 THEN 'missing' WHEN count(valid_from) > 1 THEN 'ambiguous'
            WHEN max(rate) IS NULL THEN 'null_rate' END AS problem,
       count(valid_from) AS rate_rows, login_count
FROM needs n
LEFT JOIN usable_rates r ON r.currency_id = n.currency_id AND r.main_currency = n.main_currency
                        AND r.rate_type = n.rate_type AND rate_day BETWEEN valid_from AND valid_to
GROUP BY 1, 2, 3, 4, login_count
HAVING problem IS NOT NULL
