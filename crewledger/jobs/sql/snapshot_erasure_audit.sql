-- uses: screened_rows
WITH due AS (
    SELECT party_id FROM screened_rows WHERE reject_reason IS NULL AND party_id IS NOT NULL
    EXCEPT SELECT party_id FROM screened_rows WHERE reject_reason IS NULL AND mth_end_dt >= DATE '2024-07-01'
    EXCEPT SELECT party_id FROM assignments
           WHERE assignment_status_type_id <> 3 AND effective_end_date >= DATE '2024-07-01'
)
SELECT if(reject_reason IS NULL, 'snapshots', 'quarantine') AS store,
       if(reject_reason = 'unknown_period', '(unknown)', period_name) AS period,
       count(*) AS stored_rows, count(due.party_id) AS erased_rows, 0::BIGINT AS named_rows
FROM screened_rows s LEFT JOIN due ON due.party_id = s.party_id
GROUP BY 1, 2
