-- uses: active_reviews
WITH planned AS (
    SELECT login, mth_id, coalesce(sum(salary_amount), 0) AS planned, min(main_rep_currency_id) AS currency_id
    FROM salary_details WHERE login IS NOT NULL AND mth_id BETWEEN 202507 AND 202606
    GROUP BY ALL
), reviewed AS (
    SELECT *, (SELECT new_salary FROM active_reviews r
               WHERE r.login = p.login AND look_mth_id <= mth_id AND new_salary IS NOT NULL
               ORDER BY look_mth_id DESC, new_salary DESC LIMIT 1) AS raised
    FROM planned p
)
SELECT mth_id, currency_id, count(*) AS people, count(raised) AS reviewed_people,
       sum(planned)::DECIMAL(28,2) AS planned_total, sum(coalesce(raised, planned))::DECIMAL(28,2) AS reviewed_total,
       (reviewed_total - planned_total)::DECIMAL(28,2) AS uplift
FROM reviewed
GROUP BY mth_id, currency_id
