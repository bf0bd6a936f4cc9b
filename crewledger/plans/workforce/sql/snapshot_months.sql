SELECT *, date_trunc('month', mth_end_dt)::DATE AS month, min(month) OVER () AS first_month,
       max(month) OVER () AS last_month
FROM headcount_snapshots
