SELECT loan_id, saldo_main_amount AS balance
FROM (SELECT loan_id, unnest(repayments, recursive := true) FROM loans)
QUALIFY payment_num = max(payment_num) OVER (PARTITION BY loan_id) AND saldo_main_amount IS NOT NULL
