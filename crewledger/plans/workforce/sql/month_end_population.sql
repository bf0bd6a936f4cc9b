-- uses: accounting_months
WITH present AS (
    SELECT mth_end_dt, legal_entity_id, assignment_id, login, rep_salary_rate,
           row_number() OVER (PARTITION BY mth_end_dt, legal_entity_id, assignment_id
                              ORDER BY rep_salary_rate DESC NULLS LAST) AS place
    FROM (SELECT DISTINCT mth_end_dt FROM accounting_months
          WHERE mth_end_dt BETWEEN DATE '2012-01-31' AND DATE '2025-06-30')
    JOIN assignments ON mth_end_dt BETWEEN effective_start_date AND effective_end_date
    WHERE assignment_status_type_id <> 3
)
SELECT mth_end_dt, legal_entity_id, count(DISTINCT assignment_id) AS assignment_count,
       count(DISTINCT login) AS login_count,
       coalesce(sum(rep_salary_rate) FILTER (place = 1), 0)::DECIMAL(22,4) AS fte
FROM present
GROUP BY ALL
