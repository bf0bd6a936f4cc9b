-- uses: compared_rows, movement_causes, replacement_flags
SELECT r.* EXCLUDE (assignment_key, segment_key, is_reversal, delta, replacement, concat_key),
       c.cause || coalesce(' ' || f.flag, '') AS cause, r.delta AS gl_actual_headcount_delta, r.replacement,
       r.concat_key
FROM compared_rows r
LEFT JOIN movement_causes c ON c.period_name = r.period_name AND c.party_id = r.party_id
LEFT JOIN replacement_flags f ON f.period_name = r.period_name AND f.party_id = r.party_id
