SELECT assignment_id, count(*) AS estimated_rows
FROM payments
WHERE assignment_id IS NOT NULL
GROUP BY assignment_id
HAVING count(*) * 500 > (SELECT count(assignment_id) FROM payments)
