-- uses: accounting_months
WITH decided AS (
    SELECT period_name, start_date, closing_status,
           closing_status = 'O' OR NOT coalesce(loaded_at > last_update_date, false) AS stale
    FROM (SELECT period_name, start_date, end_date, loaded_at, unnest(statuses, recursive := true)
          FROM accounting_months)
    WHERE start_date >= DATE '2012-01-01' AND end_date <= DATE '2025-07-15'
      AND application_id IN (801, 101) AND closing_status IN ('O', 'C')
    QUALIFY row_number() OVER (PARTITION BY period_name
                                    ORDER BY last_update_date DESC NULLS FIRST, closing_status DESC) = 1
), planned AS (
    SELECT * FROM decided QUALIFY stale OR lag(stale) OVER (ORDER BY start_date, period_name)
)
SELECT period_name, start_date, closing_status,
       CASE WHEN NOT stale THEN 'successor' WHEN closing_status = 'O' THEN 'open' ELSE 'changed' END AS reason,
       row_number() OVER (ORDER BY start_date, period_name)::INT AS run_order
FROM planned
