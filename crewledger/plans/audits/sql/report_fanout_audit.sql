-- uses: assignment_roster, main_assignment_profiles, active_reviews, current_salaries
SELECT *, concat_ws(',', if(roster_rows > assignment_count, 'repeated_assignment', NULL),
                    if(profile_rows = 0, 'no_main', NULL), if(profile_rows > 1, 'several_mains', NULL),
                    if(review_rows > 1, 'several_reviews', NULL),
                    if(salary_groups > 1, 'several_currencies', NULL)) AS problems
FROM (SELECT login, count(*) AS roster_rows, count(DISTINCT assignment_id) AS assignment_count,
             (SELECT count(*) FROM main_assignment_profiles p WHERE p.login = r.login) AS profile_rows,
             (SELECT count(*) FROM active_reviews v WHERE v.login = r.login) AS review_rows,
             (SELECT count(*) FROM current_salaries s WHERE s.login = r.login) AS salary_groups
      FROM assignment_roster r GROUP BY login)
WHERE problems <> ''
