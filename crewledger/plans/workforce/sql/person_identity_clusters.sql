WITH RECURSIVE known AS (
    SELECT DISTINCT party_id, login, person_id FROM assignments WHERE party_id IS NOT NULL
), links AS (
    SELECT a.party_id, b.party_id AS other FROM known a JOIN known b USING (login)
    UNION
    SELECT a.party_id, b.party_id FROM known a JOIN known b USING (person_id)
), reached AS (
    FROM links
    UNION
    SELECT r.party_id, l.other FROM reached r JOIN links l ON l.party_id = r.other
), members AS (
    SELECT party_id, min(other) AS cluster_id FROM reached GROUP BY party_id
)
SELECT party_id, cluster_id, party_count, login_count
FROM members
JOIN (SELECT cluster_id, count(DISTINCT party_id) AS party_count, count(DISTINCT login) AS login_count
      FROM members JOIN known USING (party_id) GROUP BY cluster_id) USING (cluster_id)
