-- Both runs fall in July, so they share their report date and windows.
WITH editions AS (
    (WITH run_dates AS (SELECT DATE '2025-07-01' AS run_date)
     SELECT false AS is_new, * FROM ({compensation_report given run_dates}))
    UNION ALL
    SELECT true, * FROM ({compensation_report})
), row_gains AS (
    SELECT * EXCLUDE (is_new), sum(if(is_new, 1, -1)) AS gain FROM editions GROUP BY ALL
), logins AS (
    SELECT login, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM editions
    WHERE login IN (SELECT login FROM row_gains WHERE gain <> 0)
    GROUP BY login
), gains AS (
    SELECT login, name, value, sum(if(is_new, 1, -1)) AS gain
    FROM (SELECT is_new, COLUMNS(* EXCLUDE (is_new))::VARCHAR FROM editions)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (is_new, login))))
    GROUP BY ALL
), names AS (
    SELECT login, string_agg(DISTINCT name, ',' ORDER BY name) AS names FROM gains WHERE gain <> 0 GROUP BY login
)
SELECT login, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_rows, new_rows, if(change = 'changed', coalesce(names, ''), NULL) AS changed_columns
FROM logins LEFT JOIN names USING (login)
