WITH staffed AS (
    SELECT mth_end_dt, assignment_id, list(DISTINCT party_id) AS parties
    FROM headcount_snapshots WHERE assignment_id <> 0 GROUP BY ALL
), history AS (
    SELECT mth_end_dt, assignment_id, list(DISTINCT party_id) AS parties
    FROM (SELECT DISTINCT mth_end_dt FROM headcount_snapshots)
    JOIN assignments ON mth_end_dt BETWEEN effective_start_date AND effective_end_date
    WHERE assignment_status_type_id <> 3
    GROUP BY ALL
)
SELECT mth_end_dt, assignment_id,
       CASE WHEN s.parties IS NULL THEN 'missing_in_snapshot' WHEN h.parties IS NULL THEN 'missing_in_history'
            WHEN NOT list_has_any(s.parties, h.parties) THEN 'party_mismatch' END AS problem
FROM staffed s FULL JOIN history h USING (mth_end_dt, assignment_id)
WHERE problem IS NOT NULL
