-- uses: accepted_rows, accounting_months
WITH tracked AS (
    SELECT * EXCLUDE (assignment_id, concat_key, mth_id, mth_desc_us, mth_start_dt, mth_end_dt, year_id, insert_date)
    FROM accepted_rows
), cells AS (
    UNPIVOT (SELECT assignment_key, segment_key, period_name,
                    coalesce('=' || COLUMNS(* EXCLUDE (assignment_key, segment_key, period_name))::VARCHAR, '')
             FROM tracked)
    ON COLUMNS(* EXCLUDE (assignment_key, segment_key, period_name)) INTO NAME attribute VALUE content
), calendar AS (
    SELECT period_name, start_date, row_number() OVER (ORDER BY period_year, period_num, period_name) AS nr
    FROM accounting_months
), differences AS (
    SELECT assignment_key, segment_key, period_name, start_date, nr,
           string_agg(attribute, ',' ORDER BY attribute) FILTER (content <> before) AS changed_columns
    FROM (SELECT *, lag(content) OVER (PARTITION BY assignment_key, segment_key, attribute ORDER BY nr) AS before
          FROM cells JOIN calendar USING (period_name))
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY assignment_key, segment_key ORDER BY nr) AS version_nr
    FROM (SELECT *, changed_columns IS NOT NULL
                    OR lag(nr) OVER (PARTITION BY assignment_key, segment_key ORDER BY nr) IS DISTINCT FROM nr - 1
                    AS begins
          FROM differences)
)
SELECT assignment_key AS assignment_id, segment_key AS concat_key, version_nr::INT AS version_nr,
       min(start_date) AS valid_from, last_day(max(start_date)) AS valid_to, count(*)::INT AS period_count,
       max(changed_columns) AS changed_columns, party_id, position_id, bo_id, actual_headcount
FROM numbered JOIN tracked USING (assignment_key, segment_key, period_name)
GROUP BY ALL
