-- uses: clock
SELECT * FROM assignments
WHERE assignment_status_type_id <> 3
  AND (SELECT report_date FROM clock) BETWEEN effective_start_date AND effective_end_date
