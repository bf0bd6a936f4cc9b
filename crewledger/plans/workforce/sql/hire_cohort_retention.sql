-- uses: employment_spells
SELECT first_mth_id AS cohort_mth_id, months_since, count(*) AS cohort_size,
       count(*) FILTER (months_present > months_since) AS retained, retained / cohort_size AS retained_share
FROM (SELECT *, unnest(generate_series(0, date_diff('month', strptime(first_mth_id::VARCHAR, '%Y%m'),
                                                    (SELECT max(mth_end_dt)
                                                         FROM headcount_snapshots))))::INT AS months_since
      FROM employment_spells WHERE NOT from_start)
GROUP BY 1, 2
