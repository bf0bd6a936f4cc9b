-- uses: active_reviews
SELECT m.login, mth_id, look_mth_id, base_salary, coalesce(new_salary, base_salary) AS salary
FROM (SELECT login, mth_id, sum(salary_amount)::DECIMAL(18,2) AS base_salary
      FROM salary_details WHERE login IS NOT NULL GROUP BY ALL) m
LEFT JOIN active_reviews r ON r.login = m.login AND look_mth_id <= mth_id
