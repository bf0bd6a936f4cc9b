-- uses: clock
SELECT subject_login AS login, review_start_date,
       (date_trunc('month', review_start_date) + INTERVAL 2 MONTH)::DATE AS look_date,
       strftime(look_date, '%Y%m')::INT AS look_mth_id, salary_after_review_val AS new_salary,
       CASE WHEN coalesce(bonus_rsu, 0) = 0 THEN bonus_absolute END AS cash_bonus
FROM reviews
WHERE status = 'announced' AND (SELECT run_date FROM clock) BETWEEN review_start_date AND look_date + INTERVAL 1 MONTH
