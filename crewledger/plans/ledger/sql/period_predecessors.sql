-- uses: accounting_months
SELECT period_name, prev_period_name, mth_id, mth_desc_us, mth_start_dt, mth_end_dt, year_id,
       (SELECT count(*) FROM headcount_snapshots s WHERE s.period_name = m.period_name) AS snapshot_rows,
       EXISTS (FROM headcount_snapshots s WHERE s.period_name = m.prev_period_name) AS comparable
FROM accounting_months m
