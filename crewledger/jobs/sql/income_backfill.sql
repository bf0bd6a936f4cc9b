(WITH run_dates AS (SELECT DATE '2025-01-15' AS run_date)
 SELECT (FROM run_dates) AS run_date, * FROM ({total_income given run_dates}))
UNION ALL
(WITH run_dates AS (SELECT DATE '2025-03-01' AS run_date)
 SELECT (FROM run_dates) AS run_date, * FROM ({total_income given run_dates}))
UNION ALL
(WITH run_dates AS (SELECT DATE '2025-07-15' AS run_date)
 SELECT (FROM run_dates) AS run_date, * FROM ({total_income given run_dates}))
