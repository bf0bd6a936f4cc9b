-- uses: active_assignments
SELECT login, count(DISTINCT assignment_id) AS active_assignments
FROM active_assignments
ANTI JOIN lookups ON lookup_code = login AND lookup_type = 'EXCLUDED_LOGIN' AND attribute1 = 'all'
WHERE login IS NOT NULL
GROUP BY login
