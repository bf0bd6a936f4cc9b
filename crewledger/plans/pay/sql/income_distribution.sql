-- uses: total_income
SELECT main_currency, year_nr, n AS people, sum(income)::DECIMAL(28,2) AS income_sum,
       max(income) FILTER (i = ceil(n / 2)) AS median_income,
       sum(income) FILTER (i > n - ceil(n / 10)) / income_sum AS top_decile_share,
       sum((2 * i - n - 1) * income) / (n * income_sum) AS gini
FROM (SELECT *, row_number() OVER (earners ORDER BY income) AS i, count(*) OVER earners AS n
      FROM total_income WHERE basis = 'eff' AND main_currency IS NOT NULL AND income > 0
      WINDOW earners AS (PARTITION BY main_currency, year_nr))
GROUP BY main_currency, year_nr, n
