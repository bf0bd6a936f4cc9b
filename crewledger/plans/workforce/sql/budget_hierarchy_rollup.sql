-- uses: compared_rows
WITH placed AS (
    SELECT period_name, party_id, is_reversal, actual_headcount, delta, unnest(['main', 'altern']) AS hierarchy,
           unnest([[level1_name, level2_name, level3_name, level4_name, level5_name,
                    level6_name, level7_name, level8_name, level9_name, level10_name],
                   [level1_name_altern, level2_name_altern, level3_name_altern, level4_name_altern, level5_name_altern,
                    level6_name_altern, level7_name_altern, level8_name_altern, level9_name_altern,
                    level10_name_altern]]) AS levels
    FROM compared_rows
)
SELECT period_name, hierarchy, depth, CASE WHEN depth > 0 THEN array_to_string(levels[1:depth], ' / ') END AS unit_path,
       sum(actual_headcount)::DECIMAL(22,4) AS headcount, sum(delta)::DECIMAL(22,4) AS delta,
       count(DISTINCT party_id) FILTER (NOT is_reversal) AS people
FROM (SELECT *, unnest(range(11))::INT AS depth FROM placed)
WHERE list_count(levels[1:depth]) = depth
GROUP BY 1, 2, 3, 4
