-- uses: main_assignment_profiles
SELECT DISTINCT from_currency_id AS currency_id, to_currency_id AS main_currency,
       legal_entity_convert_type AS rate_type,
                conversion_day AS valid_from, conversion_day_to AS valid_to, rate
FROM fx_rates WHERE from_currency_id <> to_currency_id
UNION ALL
SELECT DISTINCT main_currency, main_currency, rate_type, DATE '0001-01-01', DATE '9999-12-31', 1::DECIMAL(15,8)
FROM main_assignment_profiles
