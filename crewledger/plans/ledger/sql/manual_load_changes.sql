-- uses: compared_rows
SELECT period_name, assignment_id, concat_key, bo_id, is_reversal, delta, 'manual_load' AS cause
FROM compared_rows
WHERE party_id IS NULL AND delta <> 0
