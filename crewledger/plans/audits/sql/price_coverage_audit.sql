-- uses: vesting_events, share_price_book
SELECT n.class_code, schedule_date,
       CASE WHEN count(valid_from) = 0 THEN 'missing' WHEN count(valid_from) > 1 THEN 'ambiguous'
            WHEN max(price) IS NULL THEN 'unreadable' END AS problem,
       count(valid_from) AS price_rows, tranche_count
FROM (SELECT class_code, schedule_date, count(*) AS tranche_count FROM vesting_events GROUP BY ALL) n
LEFT JOIN share_price_book p ON p.class_code = n.class_code AND schedule_date BETWEEN valid_from AND valid_to
GROUP BY 1, 2, tranche_count
HAVING problem IS NOT NULL
