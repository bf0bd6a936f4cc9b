-- uses: accepted_rows
WITH live AS (
    SELECT * FROM accepted_rows WHERE data_type IS NOT NULL AND party_id IS NOT NULL
), positions AS (
    SELECT period_name, party_id, string_agg(DISTINCT token, ';' ORDER BY token) AS budget_positions
    FROM (SELECT period_name, party_id, unnest(string_split(bp_list, ';')) AS token FROM live)
    WHERE token <> ''
    GROUP BY ALL
)
SELECT period_name, party_id, count(*) AS live_rows,
       sum(is_intern)::BIGINT AS is_intern, sum(is_maternity)::BIGINT AS is_maternity,
       sum(is_outstaff)::BIGINT AS is_outstaff, sum(actual_headcount)::DECIMAL(22,4) AS headcount, budget_positions
FROM live LEFT JOIN positions USING (period_name, party_id)
GROUP BY period_name, party_id, budget_positions
