-- uses: compared_rows
SELECT period_name, assignment_id, concat_key, party_id, position_id, is_reversal, actual_headcount, delta
FROM compared_rows
