-- uses: main_assignment_profiles
SELECT DISTINCT login, assignment_id, main_assignment_id, main_currency, rate_type
FROM assignments JOIN main_assignment_profiles USING (login)
WHERE assignment_status_type_id <> 3
