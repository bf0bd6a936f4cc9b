WITH all_rows AS (
    SELECT 'assignments' AS table_name, to_json(t) AS cells FROM assignments t
    UNION ALL SELECT 'contract_versions', to_json(t) FROM contract_versions t
    UNION ALL SELECT 'salary_details', to_json(t) FROM salary_details t
    UNION ALL SELECT 'payments', to_json(t) FROM payments t
    UNION ALL SELECT 'reviews', to_json(t) FROM reviews t
    UNION ALL SELECT 'equity_grants', to_json(t) FROM equity_grants t
    UNION ALL SELECT 'loans', to_json(t) FROM loans t
    UNION ALL SELECT 'headcount_snapshots', to_json(t) FROM headcount_snapshots t
    UNION ALL SELECT 'position_statuses', to_json(t) FROM position_statuses t
    UNION ALL SELECT 'fx_rates', to_json(t) FROM fx_rates t
    UNION ALL SELECT 'lookups', to_json(t) FROM lookups t
    UNION ALL SELECT 'gl_periods', to_json(t) FROM gl_periods t
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (cell = 'null') AS null_count,
       count(*) FILTER (regexp_full_match(cell, '" *"|\[\]')) AS blank_count
FROM (SELECT table_name, unnest(json_keys(cells)) AS column_name, unnest(json_extract(cells, '$.*'))::VARCHAR AS cell
      FROM all_rows)
GROUP BY ALL
