-- uses: active_population, vesting_events
SELECT CASE WHEN declared IS DISTINCT FROM 'Y' THEN 'undeclared'
            WHEN grant_status IS NULL OR regexp_matches(grant_status, 'DELETED|NOT.AGREED', 's') THEN 'void'
            WHEN len(deals) > 0 AND len([d FOR d IN deals IF d.grant_id_to IS NULL]) = 0 THEN 'exchanged'
            WHEN grant_id IN (SELECT grant_id FROM vesting_events) THEN 'vesting'
            WHEN lower(holder_login) IN (SELECT login FROM active_population) THEN 'nothing_vests'
            ELSE 'holder_not_covered' END AS outcome,
       class_code, count(*) AS grant_count
FROM equity_grants
GROUP BY 1, 2
