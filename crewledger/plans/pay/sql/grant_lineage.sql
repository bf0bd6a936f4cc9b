WITH RECURSIVE links AS (
    SELECT DISTINCT grant_id, deal.grant_id_to AS target
    FROM (SELECT grant_id, unnest(deals) AS deal FROM equity_grants)
    WHERE deal.grant_id_to IN (SELECT grant_id FROM equity_grants)
), reached (grant_id, target, hops) USING KEY (grant_id, target) AS (
    SELECT grant_id, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.grant_id, l.target, r.hops + 1
    FROM reached r
    JOIN links l ON l.grant_id = r.target
    ANTI JOIN recurring.reached seen ON seen.grant_id = r.grant_id AND seen.target = l.target
)
SELECT grant_id, target AS final_grant_id, hops
FROM (SELECT DISTINCT grant_id FROM links)
LEFT JOIN (FROM reached WHERE target NOT IN (SELECT grant_id FROM links)) USING (grant_id)
