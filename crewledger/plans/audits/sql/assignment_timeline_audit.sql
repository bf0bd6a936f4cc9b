WITH versions AS (
    SELECT assignment_id, effective_start_date AS from_day, effective_end_date AS to_day
    FROM (SELECT DISTINCT * FROM assignments)
), borders AS (
    SELECT DISTINCT assignment_id, unnest([from_day, to_day + 1]) AS day FROM versions WHERE from_day <= to_day
), states AS (
    SELECT *, (SELECT CASE count(*) WHEN 0 THEN 'gap' WHEN 1 THEN 'sound' ELSE 'overlap' END FROM versions v
               WHERE v.assignment_id = b.assignment_id AND day BETWEEN from_day AND to_day) AS problem
    FROM borders b
), changes AS (
    FROM states QUALIFY problem IS DISTINCT FROM lag(problem) OVER (PARTITION BY assignment_id ORDER BY day)
)
SELECT assignment_id, problem, day AS from_day, lead(day) OVER (PARTITION BY assignment_id ORDER BY day) - 1 AS to_day
FROM changes
QUALIFY problem <> 'sound' AND to_day IS NOT NULL
UNION
SELECT assignment_id, 'inverted', from_day, to_day FROM versions WHERE from_day > to_day
