WITH priced AS (
    SELECT *, CASE WHEN regexp_full_match(description, ' *\d{1,7}([.,]\d{1,8})? *')
                   THEN replace(description, ',', '.')::DECIMAL(15,8) END AS price
    FROM lookups
), closes AS (
    SELECT start_date_active AS valid_from,
           coalesce(lead(start_date_active) OVER (ORDER BY start_date_active) - 1, DATE '3999-12-31') AS valid_to,
           max(price) AS price
    FROM priced WHERE lookup_type = 'SHARE_CLOSE' AND start_date_active IS NOT NULL
    GROUP BY start_date_active
)
SELECT attribute1 AS class_code, 'manual' AS price_source, start_date_active AS valid_from,
       coalesce(end_date_active, DATE '4000-01-01') AS valid_to, price
FROM priced WHERE lookup_type = 'GRANT_PRICE' AND language = 'RU'
UNION ALL
SELECT unnest((SELECT list(lookup_code) FROM lookups
               WHERE lookup_type = 'SHARE_CLASS' AND language = 'US' AND attribute1 = '202')), 'market', *
FROM closes
