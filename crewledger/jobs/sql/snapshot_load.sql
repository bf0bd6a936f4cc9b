-- uses: screened_rows
SELECT period_name, source_rows, source_rows - count(*) AS repeated_rows,
       count(*) FILTER (reject_reason = 'unknown_period') AS unknown_period,
       count(*) FILTER (reject_reason = 'reversal_input') AS reversal_input,
       count(*) FILTER (reject_reason = 'repeated_key') AS repeated_key,
       count(*) FILTER (reject_reason IS NULL) AS accepted_rows,
       coalesce(sum(actual_headcount) FILTER (reject_reason IS NULL), 0)::DECIMAL(22,4) AS headcount
FROM screened_rows
JOIN (SELECT period_name, count(*) AS source_rows FROM headcount_snapshots GROUP BY ALL) USING (period_name)
GROUP BY period_name, source_rows
