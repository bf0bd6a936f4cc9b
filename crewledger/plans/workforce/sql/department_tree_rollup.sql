-- uses: active_assignments
WITH RECURSIVE departments AS (
    SELECT d.lookup_id AS id, p.lookup_id AS parent
    FROM lookups d LEFT JOIN lookups p ON p.lookup_id = d.parent_id AND p.lookup_type = 'DEPARTMENT'
    WHERE d.lookup_type = 'DEPARTMENT'
), climbs AS (
    SELECT id AS department_id, id, parent, [id] AS path FROM departments
    UNION ALL
    SELECT c.department_id, d.id, d.parent, list_append(path, d.id)
    FROM climbs c JOIN departments d ON d.id = c.parent
    WHERE NOT list_contains(path, d.id)
)
SELECT d.id AS department_id, top.id AS root_id, (len(top.path) - 1)::INT AS depth,
       (SELECT count(DISTINCT assignment_id) FROM active_assignments a WHERE a.department_id = d.id) AS own_assignments,
       (SELECT count(DISTINCT assignment_id) FROM active_assignments JOIN climbs c USING (department_id)
        WHERE c.id = d.id) AS total_assignments
FROM departments d LEFT JOIN climbs top ON top.department_id = d.id AND top.parent IS NULL
