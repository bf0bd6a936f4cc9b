-- uses: accepted_rows
WITH shares AS (
    SELECT period_name, party_id, unnest(tokens) AS budget_position,
           greatest(coalesce(actual_headcount, 0), 0) / len(tokens) AS share
    FROM (SELECT *, list_distinct([t FOR t IN string_split(bp_list, ';') IF t <> '']) AS tokens FROM accepted_rows)
)
SELECT budget_position, count(DISTINCT period_name) AS periods_funded, count(DISTINCT party_id) AS people,
       max(in_period) AS peak_people, sum(share) AS headcount_months
FROM (SELECT *, count(DISTINCT party_id) OVER (PARTITION BY budget_position, period_name) AS in_period FROM shares)
GROUP BY budget_position
