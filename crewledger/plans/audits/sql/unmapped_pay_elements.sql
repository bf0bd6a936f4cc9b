-- uses: named_payments, pay_categories
-- The distance function counts bytes here, so the characters of each pair are first mapped to ASCII.
WITH unmapped AS (
    SELECT element_name, count(*) AS payment_count, count(DISTINCT assignment_id) AS assignment_count,
           max(payment_day_dt) AS last_paid
    FROM named_payments ANTI JOIN pay_categories USING (element_name)
    WHERE element_group_name_ru = 'Budgetary Control Bonus' AND element_name IS NOT NULL
    GROUP BY element_name
), pairs AS (
    SELECT u.*, c.element_name AS closest_name,
           array_to_string(list_distinct(string_split(u.element_name || c.element_name, '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS ascii
    FROM unmapped u LEFT JOIN pay_categories c ON true
)
SELECT * EXCLUDE (alphabet, ascii),
       levenshtein(translate(element_name, alphabet, ascii),
                   translate(closest_name, alphabet, ascii))::INT AS edit_distance
FROM pairs
QUALIFY row_number() OVER (PARTITION BY element_name ORDER BY edit_distance, closest_name) = 1
