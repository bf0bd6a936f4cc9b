SELECT DISTINCT description AS element_name, lower(lookup_type[5:]) AS category
FROM lookups
WHERE lookup_type IN ('PAY_BONUS', 'PAY_OTHER', 'PAY_PIECERATE') AND description IS NOT NULL
