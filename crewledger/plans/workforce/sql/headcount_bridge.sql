-- uses: accounting_months, accepted_rows, compared_rows, movement_causes
WITH compared AS (
    SELECT period_name, prev_period_name FROM accounting_months
    WHERE period_name IN (SELECT period_name FROM accepted_rows)
         AND prev_period_name IN (SELECT period_name FROM accepted_rows)
), items AS (
    SELECT c.period_name, bo_id, 'opening' AS item, actual_headcount AS n
    FROM accepted_rows r JOIN compared c ON c.prev_period_name = r.period_name
    UNION ALL
    SELECT period_name, bo_id, 'closing', actual_headcount FROM accepted_rows SEMI JOIN compared USING (period_name)
    UNION ALL
    SELECT period_name, bo_id, coalesce(cause, 'none'), delta
    FROM compared_rows SEMI JOIN compared USING (period_name) LEFT JOIN movement_causes USING (period_name, party_id)
)
SELECT period_name, bo_id,
       coalesce(sum(n) FILTER (item = 'opening'), 0)::DECIMAL(22,4) AS opening,
       coalesce(sum(n) FILTER (item = 'hire'), 0)::DECIMAL(22,4) AS hired,
       coalesce(sum(n) FILTER (item = 'termination'), 0)::DECIMAL(22,4) AS terminated,
       coalesce(sum(n) FILTER (item LIKE 'transfer%'), 0)::DECIMAL(22,4) AS transferred,
       coalesce(sum(n) FILTER (item = 'headcount_change'), 0)::DECIMAL(22,4) AS resized,
       coalesce(sum(n) FILTER (item LIKE '%staff%' OR item LIKE 'leave%'), 0)::DECIMAL(22,4) AS status_changed,
       coalesce(sum(n) FILTER (item = 'none'), 0)::DECIMAL(22,4) AS unexplained,
       coalesce(sum(if(item = 'closing', n, -n)), 0)::DECIMAL(22,4) AS residual,
       coalesce(sum(n) FILTER (item = 'closing'), 0)::DECIMAL(22,4) AS closing
FROM items
GROUP BY ALL
