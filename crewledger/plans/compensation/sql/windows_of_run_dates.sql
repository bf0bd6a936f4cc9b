-- uses: run_dates
WITH runs AS (
    SELECT run_date, date_trunc('month', run_date)::DATE AS m, m - 1 AS report_date FROM run_dates
), past AS (
    SELECT *, unnest(generate_series(year(report_date) - 3, year(report_date))) AS y FROM runs
), spans AS (
    SELECT run_date, report_date, 'cal' AS basis, 0 AS year_nr, m AS first_day, make_date(year(m), 12, 31) AS last_day
    FROM runs
    UNION ALL
    SELECT run_date, report_date, 'eff', 0, m, last_day(m + INTERVAL 11 MONTH) FROM runs
    UNION ALL
    SELECT run_date, report_date, 'cal', year(run_date) - y + 1, make_date(y, 1, 1),
           least(make_date(y, 12, 31), report_date)
    FROM past
    UNION ALL
    SELECT run_date, report_date, 'eff', year(run_date) - y + 1,
           make_date(y, month(report_date), 1) - INTERVAL 11 MONTH, last_day(make_date(y, month(report_date), 1))
    FROM past
)
SELECT run_date, basis, year_nr::INT AS year_nr, report_date, first_day::DATE AS window_start,
       last_day::DATE AS window_end,
       (min(first_day) FILTER (basis = 'eff') OVER (PARTITION BY run_date))::DATE AS horizon_start,
       (max(last_day) FILTER (basis = 'eff') OVER (PARTITION BY run_date))::DATE AS horizon_end
FROM spans
