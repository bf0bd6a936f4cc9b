-- uses: total_income
SELECT login, i.main_currency, rank() OVER (PARTITION BY i.main_currency ORDER BY i.income DESC)::INT AS income_rank,
       i.income, p.income AS previous_income, CASE WHEN p.income > 0 THEN i.income / p.income END AS growth_factor,
       i.vest / i.income AS equity_share
FROM total_income i JOIN total_income p USING (login, basis)
WHERE basis = 'eff' AND i.year_nr = 1 AND p.year_nr = 2 AND i.main_currency IS NOT NULL AND i.income > 0
QUALIFY income_rank <= 20
