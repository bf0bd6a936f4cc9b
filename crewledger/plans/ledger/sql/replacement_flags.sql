-- uses: accounting_months, headcount_deltas
SELECT d.period_name, d.party_id,
       CASE WHEN count(s.bp_status_code) = 0 OR bool_or(upper(s.bp_status_code) LIKE '%REPLACEMENT%')
            THEN 'replacement' ELSE 'new' END AS flag
FROM headcount_deltas d
JOIN accounting_months m USING (period_name)
JOIN position_statuses s USING (assignment_id, position_id)
WHERE d.party_id IS NOT NULL AND m.mth_end_dt BETWEEN s.date_from AND s.date_to
GROUP BY d.period_name, d.party_id
