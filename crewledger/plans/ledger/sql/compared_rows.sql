-- uses: accounting_months, accepted_rows
SELECT r.*, false AS is_reversal,
       (CASE WHEN m.prev_period_name IN (SELECT period_name FROM accepted_rows)
             THEN coalesce(r.actual_headcount - b.actual_headcount, r.actual_headcount) END)::DECIMAL(12,4) AS delta
FROM accepted_rows r
JOIN accounting_months m ON m.period_name = r.period_name
LEFT JOIN accepted_rows b
       ON b.period_name = m.prev_period_name AND b.assignment_key = r.assignment_key AND b.segment_key = r.segment_key
UNION ALL
SELECT b.* REPLACE (m.period_name AS period_name, m.mth_id AS mth_id, m.mth_desc_us AS mth_desc_us,
                    m.mth_start_dt AS mth_start_dt, m.mth_end_dt AS mth_end_dt, m.year_id AS year_id,
                    0::DECIMAL(12,4) AS actual_headcount, 'сторно' AS data_type),
       true, -b.actual_headcount
FROM accepted_rows b
JOIN accounting_months m ON m.prev_period_name = b.period_name
ANTI JOIN accepted_rows r
       ON r.period_name = m.period_name AND r.assignment_key = b.assignment_key AND r.segment_key = b.segment_key
WHERE b.actual_headcount <> 0 AND m.period_name IN (SELECT period_name FROM accepted_rows)
