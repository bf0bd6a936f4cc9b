-- uses: movement_ledger, cause_words
SELECT period_name, cause, concat_ws(' ', stem.word, suffix.word) AS label, count(DISTINCT party_id) AS people,
       coalesce(sum(gl_actual_headcount_delta) FILTER (gl_actual_headcount_delta > 0), 0)::DECIMAL(22,4) AS gained,
       coalesce(sum(gl_actual_headcount_delta) FILTER (gl_actual_headcount_delta < 0), 0)::DECIMAL(22,4) AS lost
FROM movement_ledger
JOIN cause_words stem ON stem.code = split_part(cause, ' ', 1)
LEFT JOIN cause_words suffix ON suffix.code = split_part(cause, ' ', 2)
GROUP BY 1, 2, 3
