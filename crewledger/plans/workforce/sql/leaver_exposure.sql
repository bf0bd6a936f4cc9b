-- uses: accounting_months, movement_causes, latest_balances
WITH tranches AS (
    SELECT party_id, unnest(schedule.tranches, recursive := true)
    FROM (SELECT lower(holder_login) AS login, unnest(schedules) AS schedule FROM equity_grants WHERE declared = 'Y')
    JOIN (SELECT DISTINCT party_id, login FROM assignments) USING (login)
    WHERE schedule.date_to = DATE '4000-01-01'
), owed AS (
    SELECT DISTINCT party_id, loan_id, loan_contr_day_dt
    FROM loans JOIN latest_balances USING (loan_id) JOIN assignments USING (person_id)
    WHERE balance > 0
)
SELECT period_name, party_id,
       (SELECT coalesce(sum(schedule_amount), 0) FROM tranches t
        WHERE t.party_id = c.party_id AND schedule_date > mth_end_dt)::DECIMAL(22,4) AS unvested_units,
       (SELECT count(*) FROM owed o WHERE o.party_id = c.party_id AND loan_contr_day_dt <= mth_end_dt) AS open_loans
FROM movement_causes c JOIN accounting_months USING (period_name)
WHERE cause = 'termination'
