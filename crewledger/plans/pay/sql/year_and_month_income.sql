-- Income by component over a run's latest rolling year, as eff, and over the month in "single_month", as cal.
WITH all_months AS ({window_months given run_dates}), window_months AS (
    FROM all_months WHERE suffix = 'eff_sum_1' UNION ALL SELECT 'cal', 1, 'cal_sum_1', mth_id FROM single_month
)
SELECT login, main_currency, component,
       max(amount) FILTER (basis = 'eff') AS eff, max(amount) FILTER (basis = 'cal') AS cal
FROM ({total_income given run_dates, window_months})
UNPIVOT (amount FOR component IN (salary, bonus, piecerate, other, signup, signup2, retention, vest))
WHERE year_nr = 1
GROUP BY ALL
