-- uses: vesting_events, share_price_book
SELECT login, vest_legal_entity_name, schedule_date, grant_currency,
       (sum(units::DECIMAL(20,4) * greatest(coalesce(price, 0) - grant_price, 0))
            FILTER (grant_price IS NOT NULL))::DECIMAL(28,12) AS amount
FROM vesting_events v
LEFT JOIN share_price_book p ON p.class_code = v.class_code AND schedule_date BETWEEN valid_from AND valid_to
GROUP BY ALL
