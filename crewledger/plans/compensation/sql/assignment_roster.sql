-- uses: active_assignments, active_population, contract_labels
WITH named AS (
    SELECT a.login, a.assignment_id, a.assignment_number, a.person_id, a.party_id,
           coalesce(c.contract_number, 'Нет данных') AS asg_contract_number,
           coalesce(e.meaning, 'Нет данных') AS asg_legal_entity_name,
           coalesce(j.meaning, 'Нет данных') AS asg_job_name,
           CASE WHEN regexp_full_match(g.attribute1, ' *\d{1,9} *') THEN g.attribute1::INT ELSE 100 END AS priority,
           a.main_asg_flag = 'Y' AS flagged
    FROM active_assignments a
    SEMI JOIN active_population USING (login)
    LEFT JOIN contract_labels c USING (contract_id)
    LEFT JOIN lookups e ON e.lookup_type = 'LEGAL_ENTITY' AND e.lookup_id = a.legal_entity_id
    LEFT JOIN lookups j ON j.lookup_type = 'JOB' AND j.lookup_id = a.job_id
    LEFT JOIN lookups g ON g.lookup_type = 'BUSINESS_GROUP' AND g.lookup_id = a.business_group_id
)
SELECT * EXCLUDE (flagged),
       CASE WHEN flagged AND NOT EXISTS (FROM named rival
                                         WHERE rival.login = n.login AND rival.flagged AND rival.priority < n.priority)
            THEN 'Y' ELSE 'N' END AS main_asg_flag
FROM named n
