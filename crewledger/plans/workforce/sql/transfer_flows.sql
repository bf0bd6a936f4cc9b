-- uses: accounting_months, accepted_rows, movement_causes
WITH homes AS (
    SELECT DISTINCT ON (period_name, party_id) period_name, party_id, bo_id
    FROM accepted_rows WHERE data_type IS NOT NULL
    ORDER BY period_name, party_id, actual_headcount DESC NULLS LAST, bo_id NULLS LAST
)
SELECT m.year_id, b.bo_id AS from_bo_id, n.bo_id AS to_bo_id, count(*) AS moves,
       count(*) FILTER (cause = 'transfer_with_budget') AS with_budget, count(DISTINCT c.party_id) AS people
FROM movement_causes c
JOIN accounting_months m ON m.period_name = c.period_name
JOIN homes b ON b.party_id = c.party_id AND b.period_name = m.prev_period_name
JOIN homes n ON n.party_id = c.party_id AND n.period_name = c.period_name
WHERE cause LIKE 'transfer%'
GROUP BY ALL
