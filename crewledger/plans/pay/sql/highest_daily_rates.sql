SELECT legal_entity_convert_type, from_currency_id, to_currency_id,
       day::DATE AS conversion_day, day::DATE AS conversion_day_to, max(rate) AS rate
FROM (SELECT *, unnest(generate_series(conversion_day, least(conversion_day_to, DATE '2040-01-01'),
                                       INTERVAL 1 DAY)) AS day
      FROM fx_rates WHERE conversion_day_to IS NOT NULL)
GROUP BY ALL
