-- uses: accounting_months, person_month_profiles, movement_causes
WITH flags AS (
    UNPIVOT (SELECT period_name, party_id, is_intern, is_maternity, is_outstaff FROM person_month_profiles)
    ON is_intern, is_maternity, is_outstaff INTO NAME flag VALUE total
)
SELECT n.period_name, n.party_id, n.flag, if(n.total > 0, 'set', 'cleared') AS change
FROM flags n
JOIN accounting_months m ON m.period_name = n.period_name
JOIN flags b ON b.period_name = m.prev_period_name AND b.party_id = n.party_id AND b.flag = n.flag
ANTI JOIN movement_causes c ON c.period_name = n.period_name AND c.party_id = n.party_id
WHERE least(n.total, b.total) = 0 AND greatest(n.total, b.total) > 0
