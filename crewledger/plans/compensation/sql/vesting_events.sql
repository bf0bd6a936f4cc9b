-- uses: clock, active_population
WITH schedules AS (
    SELECT lower(holder_login) AS login, grant_id, class_code, grant_price, grant_currency, entity_id,
           unnest(schedules) AS schedule
    FROM equity_grants
    WHERE declared = 'Y' AND NOT regexp_matches(grant_status, 'DELETED|NOT.AGREED', 's')
      AND (coalesce(len(deals), 0) = 0 OR len([d FOR d IN deals IF d.grant_id_to IS NULL]) > 0)
), tranches AS (
    SELECT *, unnest(schedule.tranches) AS tranche
    FROM schedules SEMI JOIN active_population USING (login)
    WHERE schedule.date_to = DATE '4000-01-01'
         AND NOT regexp_matches(schedule.schedule_status, 'DELETED|NOT.AGREED', 's')
)
SELECT login, grant_id, class_code, grant_price, grant_currency, meaning AS vest_legal_entity_name,
       tranche.schedule_date AS schedule_date, tranche.schedule_amount AS units
FROM tranches
LEFT JOIN lookups ON lookup_type = 'VEST_ENTITY' AND language = 'US' AND lookup_code = entity_id
WHERE tranche.schedule_date BETWEEN (SELECT horizon_start FROM clock) AND (SELECT horizon_end FROM clock)
