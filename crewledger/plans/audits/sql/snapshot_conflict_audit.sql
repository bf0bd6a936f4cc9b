-- uses: screened_rows
WITH cells AS (
    SELECT period_name, assignment_key, segment_key,
           unnest(json_keys(to_json(r))) AS column_name, unnest(json_extract(to_json(r), '$.*'))::VARCHAR AS cell
    FROM screened_rows r WHERE reject_reason = 'repeated_key'
)
SELECT period_name, column_name, count(*) AS conflicting_keys
FROM (SELECT period_name, assignment_key, segment_key, column_name, count(DISTINCT cell) AS versions FROM cells
      GROUP BY ALL)
WHERE versions > 1
GROUP BY ALL
