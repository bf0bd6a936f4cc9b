-- uses: accounting_months
WITH tested AS (
    SELECT *, coalesce(assignment_id, 0) AS assignment_key, coalesce(concat_key, ' ') AS segment_key,
           CASE WHEN period_name NOT IN (SELECT period_name FROM accounting_months) THEN 'unknown_period'
                WHEN data_type = 'сторно' THEN 'reversal_input' END AS own_fault
    FROM (SELECT DISTINCT * FROM headcount_snapshots)
)
SELECT * EXCLUDE (own_fault),
       coalesce(own_fault, CASE WHEN count(*) OVER (PARTITION BY period_name, assignment_key, segment_key,
            own_fault) > 1
                                THEN 'repeated_key' END) AS reject_reason
FROM tested
