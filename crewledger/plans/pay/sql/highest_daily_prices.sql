-- uses: share_price_book
SELECT class_code, day::DATE AS day, max(price) AS price
FROM (SELECT *, unnest(generate_series(valid_from, least(valid_to, DATE '2040-01-01'), INTERVAL 1 DAY)) AS day
      FROM share_price_book)
GROUP BY ALL
