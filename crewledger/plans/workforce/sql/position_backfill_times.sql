SELECT position_id, party_id, taken_on, lag(party_id) OVER holders AS previous_party_id,
       lag(left_on) OVER holders AS vacated_on, greatest(taken_on - vacated_on - 1, 0)::INT AS vacant_days
FROM (SELECT position_id, party_id, min(effective_start_date) AS taken_on, max(effective_end_date) AS left_on
      FROM assignments
      WHERE position_id IS NOT NULL AND party_id IS NOT NULL AND assignment_status_type_id <> 3
        AND effective_start_date <= effective_end_date
      GROUP BY ALL)
WINDOW holders AS (PARTITION BY position_id ORDER BY taken_on, party_id)
QUALIFY previous_party_id IS NOT NULL
