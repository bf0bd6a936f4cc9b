SELECT DATE '2025-07-15' AS run_date
