-- uses: accounting_months, accepted_rows, movement_causes
WITH sides AS (
    SELECT period_name, party_id, cause, unnest([prev_period_name, period_name]) AS side
    FROM movement_causes JOIN accounting_months USING (period_name)
), held AS (
    SELECT DISTINCT period_name AS side, party_id, assignment_id, m.mth_id
    FROM accepted_rows JOIN accounting_months m USING (period_name)
)
SELECT period_name, cause, main_rep_currency_id AS currency_id, count(DISTINCT party_id) AS people,
       coalesce(sum(salary_amount) FILTER (side <> period_name), 0)::DECIMAL(28,2) AS salary_before,
       coalesce(sum(salary_amount) FILTER (side = period_name), 0)::DECIMAL(28,2) AS salary_after,
       (salary_after - salary_before)::DECIMAL(28,2) AS salary_change
FROM sides JOIN held USING (side, party_id) JOIN salary_details USING (assignment_id, mth_id)
GROUP BY 1, 2, 3
