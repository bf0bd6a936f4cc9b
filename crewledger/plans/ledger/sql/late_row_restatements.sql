-- uses: published_ledger, movement_ledger
WITH sides AS (
    SELECT side, period_name, coalesce(assignment_id, 0) AS assignment_id, coalesce(concat_key, ' ') AS concat_key,
           actual_headcount AS headcount, gl_actual_headcount_delta AS delta, cause
    FROM (SELECT 'old' AS side, * FROM published_ledger UNION ALL SELECT 'new', * FROM movement_ledger)
    WHERE period_name IN (SELECT period_name FROM published_ledger)
)
SELECT period_name, assignment_id, concat_key,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.headcount AS old_headcount, n.headcount AS new_headcount, o.delta AS old_delta, n.delta AS new_delta,
       o.cause AS old_cause, n.cause AS new_cause
FROM (FROM sides WHERE side = 'old') o
FULL JOIN (FROM sides WHERE side = 'new') n USING (period_name, assignment_id, concat_key)
WHERE o.side IS NULL OR n.side IS NULL OR o.headcount IS DISTINCT FROM n.headcount
   OR o.delta IS DISTINCT FROM n.delta OR o.cause IS DISTINCT FROM n.cause
