-- uses: vesting_events, highest_daily_prices
WITH scenarios AS (
    SELECT v.*, coalesce(price, 0)::DECIMAL(20,8) AS base_price, unnest([50, 75, 100, 125, 150]) AS price_percent
    FROM vesting_events v LEFT JOIN highest_daily_prices p ON p.class_code = v.class_code AND p.day = schedule_date
    WHERE schedule_date >= DATE '2025-07-01' AND grant_price IS NOT NULL AND units IS NOT NULL
)
SELECT price_percent, strftime(schedule_date, '%Y%m')::INT AS mth_id, vest_legal_entity_name, grant_currency,
       count(*) AS tranche_count,
       count(*) FILTER (base_price * price_percent * 0.01 <= grant_price) AS underwater_count,
       round(sum(units * greatest(base_price * price_percent * 0.01 - grant_price, 0)), 2)::DECIMAL(28,2) AS vest_value
FROM scenarios
GROUP BY ALL
