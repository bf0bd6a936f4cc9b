-- uses: position_backfill_times
WITH RECURSIVE chains AS (
    SELECT position_id AS first_position, party_id AS first_party, position_id, party_id, taken_on
    FROM position_backfill_times
    UNION
    SELECT first_position, first_party, b.position_id, b.party_id, b.taken_on
    FROM chains a JOIN position_backfill_times b ON b.previous_party_id = a.party_id AND b.vacated_on = a.taken_on - 1
)
SELECT h.position_id, h.party_id, chain_length, last_taken_on,
       NOT EXISTS (FROM position_backfill_times a
                   WHERE a.party_id = h.previous_party_id AND a.taken_on = h.vacated_on + 1) AS starts_chain
FROM position_backfill_times h
JOIN (SELECT first_position, first_party, count(*) AS chain_length, max(taken_on) AS last_taken_on FROM chains
      GROUP BY ALL)
  ON first_position = h.position_id AND first_party = h.party_id
