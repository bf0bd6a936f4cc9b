WITH earliest AS (
    SELECT DISTINCT ON (contract_id) * FROM contract_versions
    ORDER BY contract_id, effective_start_date, reference, attribute_category, attribute1, attribute2
), dated AS (
    SELECT *, [CASE WHEN attribute_category = 'TD' AND regexp_full_match(t, ' *\d{4}-\d{2}-\d{2} *')
                    AND t NOT LIKE '%0000-%'
                    THEN try_cast(t AS DATE) END FOR t IN [attribute1, attribute2]] AS dates
    FROM earliest
)
SELECT contract_id,
       concat('№ ', reference, ' от ',
              strftime(coalesce(dates[1], effective_start_date), '%d.%m.%Y')) AS contract_number,
       dates[1] AS sign_date, dates[2] AS planned_end
FROM dated
